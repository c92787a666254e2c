-- Per person sex-at-birth recode.
WITH /*current*/
SELECT * FROM sex
