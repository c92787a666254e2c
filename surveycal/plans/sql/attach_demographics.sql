-- Both cohorts with labels, age, age group, census gender, participant count and floored size.
WITH /*current*/
SELECT studyid, cohort, hh_id, chsa_pre_2023, cdcsd,
  CASE q40agen WHEN 1 THEN 'Female' WHEN 2 THEN 'Intersex/Indeterminate' WHEN 3 THEN 'Male' WHEN 99 THEN 'Prefer not to answer' ELSE CASE WHEN q40agen IS NOT NULL THEN 'MISSED A CASE' END END AS sex_response_combined_description,
  CASE gen WHEN 1 THEN 'Man/Boy' WHEN 2 THEN 'Woman/Girl' ELSE CASE WHEN gen IS NOT NULL THEN 'MISSED A CASE' END END AS binary_response_combined_description,
  age, 1 AS participant_cnt,
  CASE gen WHEN 1 THEN 'Men+' WHEN 2 THEN 'Women+' ELSE CASE WHEN gen IS NOT NULL THEN 'MISSED A CASE' END END AS gender,
  age_group, size AS aq2hh_size_calc
FROM banded
