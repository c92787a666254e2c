-- Shared: current rows (latest upload per id) and the two cohorts.
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY submitted_at DESC) AS rn FROM respondents
  ) WHERE rn = 1
),
split AS (
  SELECT CAST(id AS VARCHAR) AS studyid,
         CASE upld_survey_type WHEN 2 THEN 'sampled' ELSE 'self_selected' END AS cohort,
         upld_survey_type, survey_mode, q40agen, gen, chsa, chsa_pre_2023, hh_id,
         aq2hh_size_calc, cdcsd, adob
  FROM current WHERE upld_survey_type IN (1, 2)
),
aged AS (
  SELECT *, CAST(floor(datediff('day', dob, DATE '2023-12-31') / 365.25) AS INTEGER) AS age
  FROM (
    SELECT *, CASE
      WHEN adob IS NULL THEN NULL
      WHEN length(CAST(adob AS VARCHAR)) = 8 THEN CAST(try_strptime(CAST(adob AS VARCHAR), '%Y%m%d') AS DATE)
      WHEN length(CAST(adob AS VARCHAR)) = 6 THEN CAST(try_strptime(CAST(adob AS VARCHAR) || '15', '%Y%m%d') AS DATE)
      WHEN length(CAST(adob AS VARCHAR)) = 4 THEN CAST(try_strptime(CAST(adob AS VARCHAR) || '0630', '%Y%m%d') AS DATE)
      ELSE DATE '1800-01-01' END AS dob
    FROM split
  )
),
banded AS (
  SELECT *, CASE WHEN age >= 0 AND age < 15 THEN '0 to 14 years'
                 WHEN age >= 15 AND age < 65 THEN '15 to 64 years'
                 WHEN age >= 65 THEN '65 years and over' END AS age_group,
            CASE gen WHEN 1 THEN 'Men+' WHEN 2 THEN 'Women+' END AS gender,
            CASE WHEN aq2hh_size_calc IS NULL THEN NULL WHEN aq2hh_size_calc < 1 THEN 1 ELSE aq2hh_size_calc END AS size
  FROM aged
),
kept AS (
  SELECT studyid, hh_id, chsa_pre_2023, size, age, age_group, gender FROM banded
  WHERE cohort = 'sampled' AND hh_id IS NOT NULL AND chsa_pre_2023 IS NOT NULL
    AND gender IS NOT NULL AND age_group IS NOT NULL AND size IS NOT NULL
),
hh_area AS (
  SELECT hh_id, chsa_pre_2023 AS area FROM (
    SELECT hh_id, chsa_pre_2023, row_number() OVER (PARTITION BY hh_id ORDER BY count(*) DESC, chsa_pre_2023) AS rn
    FROM kept GROUP BY hh_id, chsa_pre_2023
  ) WHERE rn = 1
),
complete_sampled AS (
  SELECT k.studyid, k.hh_id, a.area AS chsa_pre_2023, k.size, k.age, k.age_group, k.gender
  FROM kept k JOIN hh_area a USING (hh_id)
),
complete_self AS (
  SELECT studyid, hh_id, chsa_pre_2023, age, age_group, gender FROM banded
  WHERE cohort = 'self_selected' AND chsa_pre_2023 IS NOT NULL AND gender IS NOT NULL AND age_group IS NOT NULL
)
,
-- Area repair: evidence (current rows of every type), crosswalk, conflicting households.
ev AS (
  SELECT CAST(id AS VARCHAR) AS studyid, hh_id, chsa, chsa_pre_2023,
         upper(regexp_replace(addr_mpostalcode, '\s+', '', 'g')) AS postal,
         upper(regexp_replace(addr_mcity, '^\s+|\s+$', '', 'g')) AS city
  FROM current
),
crosswalk AS (
  SELECT chsa, chsa_pre_2023, count(*) AS n FROM current WHERE chsa_pre_2023 IS NOT NULL GROUP BY ALL
),
repair AS (
  SELECT * FROM split WHERE cohort = 'sampled' AND hh_id IS NOT NULL AND chsa_pre_2023 IS NOT NULL
),
conflicts AS (
  SELECT hh_id, count(DISTINCT chsa_pre_2023) AS n_areas, count(*) AS members
  FROM repair GROUP BY hh_id HAVING count(DISTINCT chsa_pre_2023) >= 2
),
members AS (
  SELECT studyid, hh_id, chsa_pre_2023 FROM repair WHERE hh_id IN (SELECT hh_id FROM conflicts)
),
addr AS (
  SELECT c.hh_id, p.postal, ci.city,
         CASE WHEN p.postal IS NOT NULL THEN 'postal' WHEN ci.city IS NOT NULL THEN 'city' ELSE 'none' END AS route
  FROM conflicts c
  LEFT JOIN (
    SELECT hh_id, postal FROM (
      SELECT hh_id, postal, row_number() OVER (PARTITION BY hh_id ORDER BY count(*) DESC, postal) AS rn
      FROM ev WHERE postal IS NOT NULL AND hh_id IN (SELECT hh_id FROM conflicts) GROUP BY hh_id, postal
    ) WHERE rn = 1
  ) p USING (hh_id)
  LEFT JOIN (
    SELECT hh_id, city FROM (
      SELECT hh_id, city, row_number() OVER (PARTITION BY hh_id ORDER BY count(*) DESC, city) AS rn
      FROM ev WHERE city IS NOT NULL AND hh_id IN (SELECT hh_id FROM conflicts) GROUP BY hh_id, city
    ) WHERE rn = 1
  ) ci USING (hh_id)
),
-- Postal back-off, literally: every prefix, counting pairs among rows whose code contains it.
prefixes AS (
  SELECT hh_id, k, substr(postal, 1, k) AS q FROM (
    SELECT hh_id, postal, unnest(range(least(length(postal), 2), length(postal) + 1)) AS k
    FROM addr WHERE route = 'postal'
  )
),
prefix_groups AS (
  SELECT p.hh_id, p.k, p.q,
         (SELECT count(*) FROM (SELECT DISTINCT e.chsa, e.chsa_pre_2023 FROM ev e WHERE contains(e.postal, p.q))) AS g
  FROM prefixes p
),
final_prefix AS (
  SELECT hh_id, coalesce(max(k) FILTER (WHERE g >= 2), min(k)) AS k FROM prefix_groups GROUP BY hh_id
),
backoff AS (
  SELECT f.hh_id, p.q AS matched_prefix, e.chsa, e.chsa_pre_2023, count(*) AS n
  FROM final_prefix f JOIN prefixes p USING (hh_id, k) JOIN ev e ON contains(e.postal, p.q)
  GROUP BY ALL
),
vote0 AS (
  SELECT *, count(*) OVER (PARTITION BY hh_id) AS rows_, max(n) OVER (PARTITION BY hh_id) AS maxn
  FROM backoff WHERE chsa_pre_2023 IS NOT NULL
),
vote AS (
  SELECT chsa, chsa_pre_2023, n, hh_id,
         CASE WHEN rows_ = 1 THEN 'postal code-based match'
              WHEN max(CASE WHEN n = maxn THEN 1 ELSE 0 END) OVER (PARTITION BY hh_id, chsa_pre_2023) = 1
              THEN 'largest chsa_pre_2023' END AS note
  FROM vote0
),
fb_all AS (
  SELECT cw.chsa, cw.chsa_pre_2023, cw.n, m.hh_id FROM members m JOIN crosswalk cw USING (chsa_pre_2023)
),
fb_ranked AS (SELECT *, max(n) OVER (PARTITION BY hh_id) AS best FROM fb_all),
no_addr AS (
  SELECT chsa, chsa_pre_2023, n, hh_id, 'largest chsa x chsa_pre_2023; no pc or city' AS note
  FROM fb_ranked WHERE n = best AND hh_id IN (SELECT hh_id FROM addr WHERE route = 'none')
),
city_cand AS (
  SELECT a.hh_id, e.chsa, e.chsa_pre_2023, count(*) AS n
  FROM addr a JOIN ev e ON e.city = a.city
  WHERE a.route = 'city' AND e.chsa_pre_2023 IS NOT NULL GROUP BY ALL
),
city_sc AS (
  SELECT c.*, EXISTS (SELECT 1 FROM members m WHERE m.hh_id = c.hh_id AND m.chsa_pre_2023 = c.chsa_pre_2023) AS shared,
         count(*) OVER (PARTITION BY c.hh_id) AS k
  FROM city_cand c
),
city_any AS (SELECT *, bool_or(shared) OVER (PARTITION BY hh_id) AS anyshared FROM city_sc),
city AS (
  SELECT chsa, chsa_pre_2023, n, hh_id, CAST(NULL AS VARCHAR) AS note FROM city_any WHERE k = 1
  UNION ALL
  SELECT chsa, chsa_pre_2023, n, hh_id, CASE WHEN shared THEN 'city-based match; no pc' END
  FROM city_any WHERE k >= 2 AND anyshared
  UNION ALL
  SELECT chsa, chsa_pre_2023, n, hh_id, 'largest chsa x chsa_pre_2023; no pc, no city match'
  FROM fb_ranked WHERE n = best AND hh_id IN (SELECT hh_id FROM city_any WHERE k >= 2 AND NOT anyshared)
),
audit AS (SELECT * FROM vote UNION ALL SELECT * FROM city UNION ALL SELECT * FROM no_addr),
decide AS (
  SELECT c.hh_id,
    coalesce(
      (SELECT a.chsa_pre_2023 FROM audit a WHERE a.hh_id = c.hh_id AND a.note IS NOT NULL
       ORDER BY a.n DESC, a.chsa_pre_2023 LIMIT 1),
      CASE WHEN (SELECT count(*) FROM audit a WHERE a.hh_id = c.hh_id) = 1
           THEN (SELECT max(a.chsa_pre_2023) FROM audit a WHERE a.hh_id = c.hh_id) END,
      (SELECT f.chsa_pre_2023 FROM fb_all f WHERE f.hh_id = c.hh_id ORDER BY f.n DESC, f.chsa_pre_2023 LIMIT 1)
    ) AS chosen,
    coalesce(
      (SELECT a.note FROM audit a WHERE a.hh_id = c.hh_id AND a.note IS NOT NULL
       ORDER BY a.n DESC, a.chsa_pre_2023 LIMIT 1),
      'no noted candidate') AS decided_by
  FROM conflicts c
),
repaired AS (
  SELECT r.studyid, r.hh_id, coalesce(d.chosen, r.chsa_pre_2023) AS chsa_pre_2023,
         d.chosen AS impute_chsa_pre_2023, r.chsa_pre_2023 AS chsa_pre_2023_orig
  FROM repair r LEFT JOIN decide d USING (hh_id)
)
,
-- Answers melted to one distinct row per (person, column, answer) over every upload.
long AS (
  SELECT DISTINCT CAST(id AS VARCHAR) AS studyid, original_column, CAST(response AS INTEGER) AS response
  FROM (UNPIVOT respondents ON q40agen, q41gen_c01, q41gen_c02, q41gen_c03, gen
        INTO NAME original_column VALUE response)
  WHERE response IS NOT NULL
),
sex AS (
  SELECT studyid, f AS sex_female, i AS sex_intersex_indeterminate, m AS sex_male, p AS sex_pref_no,
         CAST(f AS INTEGER) + CAST(i AS INTEGER) + CAST(m AS INTEGER) AS sex_count,
         CASE WHEN CAST(f AS INTEGER) + CAST(i AS INTEGER) + CAST(m AS INTEGER) > 1 THEN 4
              WHEN f THEN 1 WHEN i THEN 2 WHEN m THEN 3 WHEN p THEN 99 ELSE 100 END AS sex_response_combined,
         CASE WHEN CAST(f AS INTEGER) + CAST(i AS INTEGER) + CAST(m AS INTEGER) > 1 THEN 'Reported multiple sex at birth'
              WHEN f THEN 'Female' WHEN i THEN 'Intersex/Indeterminate' WHEN m THEN 'Male'
              WHEN p THEN 'Prefer not to answer' ELSE 'MISSED A CASE' END AS sex_response_combined_description
  FROM (SELECT studyid, bool_or(response = 1) AS f, bool_or(response = 2) AS i, bool_or(response = 3) AS m,
               bool_or(response = 99) AS p
        FROM long WHERE original_column = 'q40agen' GROUP BY studyid)
),
primary_gender AS (
  SELECT DISTINCT studyid, response AS gdr_response_combined,
         CASE response WHEN 1 THEN 'Man/Boy' WHEN 2 THEN 'Woman/Girl' WHEN 3 THEN 'Non-Binary Person'
              WHEN 100 THEN 'Indeterminate' WHEN 88 THEN 'I don''t know/I am unsure'
              WHEN 99 THEN 'Prefer not to answer' WHEN 80000 THEN 'Left a comment'
              ELSE 'MISSED A CASE' END AS gdr_response_combined_description
  FROM long WHERE original_column = 'q41gen_c01'
),
gflags AS (
  SELECT *, CAST(gdr_man AS INTEGER) + CAST(gdr_woman AS INTEGER) + CAST(gdr_non_binary_person AS INTEGER) AS gdr_count
  FROM (SELECT studyid, bool_or(response = 1) AS gdr_man, bool_or(response = 3) AS gdr_non_binary_person,
               bool_or(response BETWEEN 101 AND 113) AS gdr_other, bool_or(response = 2) AS gdr_woman,
               bool_or(response = 100) AS gdr_indeterminate, bool_or(response = 88) AS gdr_dont_know,
               bool_or(response = 99) AS gdr_pref_no, bool_or(response = 80000) AS gdr_comment
        FROM long WHERE starts_with(original_column, 'q41gen') GROUP BY studyid)
),
gbinary AS (
  SELECT studyid, bm AS binary_man, bw AS binary_woman,
         CAST(bm AS INTEGER) + CAST(bw AS INTEGER) AS gdr_binary_count,
         CASE WHEN bm AND bw THEN 3 WHEN bm THEN 1 WHEN bw THEN 2 ELSE 100 END AS binary_response_combined,
         CASE WHEN bm AND bw THEN 'Reported multiple gender' WHEN bm THEN 'Man/Boy' WHEN bw THEN 'Woman/Girl'
              ELSE 'MISSED A CASE' END AS binary_response_combined_description
  FROM (SELECT studyid, bool_or(response = 1) AS bm, bool_or(response = 2) AS bw
        FROM long WHERE original_column = 'gen' GROUP BY studyid)
),
dates AS (
  SELECT CAST(id AS VARCHAR) AS studyid, adob AS dob_num, CASE
      WHEN length(CAST(adob AS VARCHAR)) = 8 THEN CAST(try_strptime(CAST(adob AS VARCHAR), '%Y%m%d') AS DATE)
      WHEN length(CAST(adob AS VARCHAR)) = 6 THEN CAST(try_strptime(CAST(adob AS VARCHAR) || '15', '%Y%m%d') AS DATE)
      WHEN length(CAST(adob AS VARCHAR)) = 4 THEN CAST(try_strptime(CAST(adob AS VARCHAR) || '0630', '%Y%m%d') AS DATE)
      ELSE DATE '1800-01-01' END AS dob
  FROM current WHERE adob IS NOT NULL
),
ages AS (
  SELECT studyid, dob, dob_num, datediff('day', dob, DATE '2023-12-31') / 365.25 AS age_full,
         CAST(floor(datediff('day', dob, DATE '2023-12-31') / 365.25) AS INTEGER) AS age
  FROM dates
)
