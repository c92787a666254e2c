-- apply_area_repair, over the repair cohort of complete-answer sampled people.
WITH /*current*/
SELECT * FROM repaired
