-- Counts of each level of age group, gender and household in the sampled cohort.
WITH /*current*/
SELECT column_name, level, count(*) AS n FROM (
  SELECT 'age_group' AS column_name, age_group AS level FROM banded WHERE cohort = 'sampled'
  UNION ALL SELECT 'gender', CASE gen WHEN 1 THEN 'Men+' WHEN 2 THEN 'Women+' ELSE CASE WHEN gen IS NOT NULL THEN 'MISSED A CASE' END END FROM banded WHERE cohort = 'sampled'
  UNION ALL SELECT 'hh_id', hh_id FROM banded WHERE cohort = 'sampled') GROUP BY ALL
