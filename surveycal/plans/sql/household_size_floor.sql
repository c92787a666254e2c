-- Raw and floored household size.
WITH /*current*/
SELECT CAST(id AS VARCHAR) AS studyid, aq2hh_size_calc AS aq2hh_size_raw, CASE WHEN aq2hh_size_calc IS NULL THEN NULL WHEN aq2hh_size_calc < 1 THEN 1 ELSE aq2hh_size_calc END AS aq2hh_size_calc FROM current
