-- One current row per person: the upload with the greatest submitted_at, and its upload count.
SELECT CAST(id AS VARCHAR) AS studyid, id, upld_survey_type, survey_mode, q40agen,
       q41gen_c01, q41gen_c02, q41gen_c03, gen, chsa, chsa_pre_2023, cdcsd, hh_id,
       aq2hh_size_calc, adob, addr_mpostalcode, addr_mcity, submitted_at, n_uploads
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY submitted_at DESC) AS rn,
         count(*) OVER (PARTITION BY id) AS n_uploads
  FROM respondents
) WHERE rn = 1
