-- Complete-case self-selected cohort.
WITH /*current*/
SELECT * FROM complete_self
