-- Distinct non-null answers per person and column over every upload.
WITH /*current*/
SELECT * FROM long
