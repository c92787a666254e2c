-- Census age band of each age.
WITH /*current*/
SELECT studyid, age, CASE WHEN age >= 0 AND age < 15 THEN '0 to 14 years' WHEN age >= 15 AND age < 65 THEN '15 to 64 years' WHEN age >= 65 THEN '65 years and over' END AS age_group FROM ages
