-- Repeated raw sampled person ids and sampled people without a household.
WITH /*current*/
SELECT 'raw_person_id' AS "check", CAST(id AS VARCHAR) AS value, count(*) AS n FROM respondents WHERE upld_survey_type = 2 GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'null_household', NULL, count(*) FROM split WHERE upld_survey_type = 2 AND hh_id IS NULL HAVING count(*) > 0
