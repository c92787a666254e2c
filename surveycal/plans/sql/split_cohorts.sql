-- Current sampled (type 2) and self-selected (type 1) people with the columns weighting uses.
WITH /*current*/
SELECT * FROM split
