-- One-margin calibration: final weights scaled so each census age group total is matched exactly.
WITH /*current*/,
wbase AS (
  SELECT c.*, 1.0 AS wt1,
         CASE WHEN f.sampled_households = 0 THEN NULL
              ELSE CAST(f.census_households_2021 AS DOUBLE) / f.sampled_households END AS wt2,
         1.0 AS wt3, f.sampled_households AS sampled_hh, fc.class
  FROM complete_sampled c
  LEFT JOIN sampling_frame f ON f.chsa_number = c.chsa_pre_2023
  LEFT JOIN (SELECT chsa_number, CAST(row_number() OVER (ORDER BY chsa_number) AS INTEGER) AS class FROM sampling_frame) fc
    ON fc.chsa_number = c.chsa_pre_2023
),
wb AS (SELECT *, wt1 * wt2 * wt3 AS base_wt FROM wbase),
hh AS (SELECT DISTINCT hh_id, chsa_pre_2023, class, sampled_hh, base_wt FROM wb),
hh_adj AS (
  SELECT h.*, CASE WHEN h.class IS NULL THEN NULL ELSE h.sampled_hh * h.base_wt / cs.s END AS adj1
  FROM hh h LEFT JOIN (
    SELECT class, CASE WHEN count(*) FILTER (WHERE base_wt IS NULL) > 0 THEN NULL ELSE sum(base_wt) END AS s
    FROM hh WHERE class IS NOT NULL GROUP BY class) cs USING (class)
),
wp AS (SELECT w.*, a.adj1, w.base_wt * a.adj1 AS v FROM wb w JOIN hh_adj a USING (hh_id, chsa_pre_2023)),
wf AS (
  SELECT p.*, p.size * p.v / t.s AS adj2, p.base_wt * p.adj1 * (p.size * p.v / t.s) AS final_wt
  FROM wp p JOIN (
    SELECT hh_id, CASE WHEN count(*) FILTER (WHERE v IS NULL) > 0 THEN NULL ELSE sum(v) END AS s FROM wp GROUP BY hh_id
  ) t USING (hh_id)
),
margins AS (
  SELECT 'age_group' AS variable, age_label AS level, CAST(value AS DOUBLE) AS freq FROM census_counts
  WHERE contains(gender_label, 'Total') AND NOT contains(age_label, 'Total')
  UNION ALL
  SELECT 'gender', gender_label, CAST(value AS DOUBLE) FROM census_counts
  WHERE contains(age_label, 'Total') AND NOT contains(gender_label, 'Total')
),
ps AS (
  SELECT w.studyid, w.age_group, w.final_wt,
         w.final_wt * m.freq / sum(w.final_wt) OVER (PARTITION BY w.age_group) AS wt_ps
  FROM wf w JOIN margins m ON m.variable = 'age_group' AND m.level = w.age_group
  WHERE w.final_wt IS NOT NULL AND w.age_group IS NOT NULL AND w.gender IS NOT NULL
)
SELECT studyid, age_group, final_wt, wt_ps FROM ps
