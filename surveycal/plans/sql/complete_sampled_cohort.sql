-- Complete-case sampled cohort; each household takes its most frequent area, lowest code on ties.
WITH /*current*/
SELECT * FROM complete_sampled
