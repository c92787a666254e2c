-- Per person binary gender recode.
WITH /*current*/
SELECT * FROM gbinary
