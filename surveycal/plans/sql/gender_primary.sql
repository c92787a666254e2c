-- Label of each distinct primary gender answer.
WITH /*current*/
SELECT * FROM primary_gender
