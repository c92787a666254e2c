-- Per person gender flags over all gender answer columns.
WITH /*current*/
SELECT * FROM gflags
