-- Numeric imputation columns of the sampled cohort: min, quartiles, mean, max, nulls.
WITH /*current*/
SELECT column_name, min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, avg(v) AS mean, quantile_cont(v, 0.75) AS q3, max(v) AS max, count(*) FILTER (WHERE v IS NULL) AS nulls
FROM (SELECT column_name, CAST(v AS DOUBLE) AS v FROM (SELECT cdcsd, chsa_pre_2023, size AS aq2hh_size_calc, age FROM banded WHERE cohort = 'sampled')
      UNPIVOT INCLUDE NULLS (v FOR column_name IN (cdcsd, chsa_pre_2023, aq2hh_size_calc, age)))
GROUP BY column_name
