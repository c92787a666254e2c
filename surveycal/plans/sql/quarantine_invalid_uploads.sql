-- Current rows weighting cannot use, with the first failing reason.
WITH /*current*/
SELECT * FROM (SELECT CAST(c.id AS VARCHAR) AS studyid, CASE
    WHEN c.upld_survey_type IS NULL OR c.upld_survey_type NOT IN (1, 2) THEN 'survey_type'
    WHEN c.hh_id IS NULL AND c.upld_survey_type = 2 THEN 'household'
    WHEN c.chsa_pre_2023 IS NOT NULL AND c.upld_survey_type = 2 AND f.chsa_number IS NULL THEN 'area'
    WHEN c.adob IS NOT NULL AND d.dob IS NULL THEN 'birth_date' END AS reason
  FROM current c LEFT JOIN sampling_frame f ON f.chsa_number = c.chsa_pre_2023
  LEFT JOIN dates d ON d.studyid = CAST(c.id AS VARCHAR)) WHERE reason IS NOT NULL
