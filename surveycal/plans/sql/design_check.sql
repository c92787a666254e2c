-- Design checks of the repaired cohort (cluster hh_id, stratum chsa_pre_2023, not nested).
WITH /*current*/
SELECT hh_id, 'cluster_in_several_strata' AS problem, count(DISTINCT chsa_pre_2023) AS n
FROM repaired WHERE hh_id IS NOT NULL GROUP BY hh_id HAVING count(DISTINCT chsa_pre_2023) >= 2
UNION ALL
SELECT NULL, 'null_cluster', count(*) FROM repaired WHERE hh_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT NULL, 'null_stratum', count(*) FROM repaired WHERE chsa_pre_2023 IS NULL HAVING count(*) > 0
