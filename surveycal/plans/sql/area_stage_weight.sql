-- First-stage design weight.
-- Raking sweeps are unrolled; the first sweep whose largest cell change is below 1 is the answer.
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
r1c0 AS (SELECT age_group, gender, sum(final_wt) AS w FROM wf WHERE final_wt IS NOT NULL AND age_group IS NOT NULL AND gender IS NOT NULL GROUP BY ALL),
r1s1m0 AS (SELECT x.age_group, x.gender, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.age_group) AS w FROM r1c0 x JOIN margins t ON t.variable = 'age_group' AND t.level = x.age_group),
r1s1m1 AS (SELECT x.age_group, x.gender, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.gender) AS w FROM r1s1m0 x JOIN margins t ON t.variable = 'gender' AND t.level = x.gender),
r1s1 AS (SELECT * FROM r1s1m1),
r1d1 AS (SELECT max(abs(a.w - b.w)) AS d FROM r1s1 a JOIN r1c0 b USING (age_group, gender)),
r1s2m0 AS (SELECT x.age_group, x.gender, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.age_group) AS w FROM r1s1 x JOIN margins t ON t.variable = 'age_group' AND t.level = x.age_group),
r1s2m1 AS (SELECT x.age_group, x.gender, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.gender) AS w FROM r1s2m0 x JOIN margins t ON t.variable = 'gender' AND t.level = x.gender),
r1s2 AS (SELECT * FROM r1s2m1),
r1d2 AS (SELECT max(abs(a.w - b.w)) AS d FROM r1s2 a JOIN r1s1 b USING (age_group, gender)),
r1s3m0 AS (SELECT x.age_group, x.gender, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.age_group) AS w FROM r1s2 x JOIN margins t ON t.variable = 'age_group' AND t.level = x.age_group),
r1s3m1 AS (SELECT x.age_group, x.gender, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.gender) AS w FROM r1s3m0 x JOIN margins t ON t.variable = 'gender' AND t.level = x.gender),
r1s3 AS (SELECT * FROM r1s3m1),
r1d3 AS (SELECT max(abs(a.w - b.w)) AS d FROM r1s3 a JOIN r1s2 b USING (age_group, gender)),
r1s4m0 AS (SELECT x.age_group, x.gender, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.age_group) AS w FROM r1s3 x JOIN margins t ON t.variable = 'age_group' AND t.level = x.age_group),
r1s4m1 AS (SELECT x.age_group, x.gender, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.gender) AS w FROM r1s4m0 x JOIN margins t ON t.variable = 'gender' AND t.level = x.gender),
r1s4 AS (SELECT * FROM r1s4m1),
r1d4 AS (SELECT max(abs(a.w - b.w)) AS d FROM r1s4 a JOIN r1s3 b USING (age_group, gender)),
r1s5m0 AS (SELECT x.age_group, x.gender, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.age_group) AS w FROM r1s4 x JOIN margins t ON t.variable = 'age_group' AND t.level = x.age_group),
r1s5m1 AS (SELECT x.age_group, x.gender, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.gender) AS w FROM r1s5m0 x JOIN margins t ON t.variable = 'gender' AND t.level = x.gender),
r1s5 AS (SELECT * FROM r1s5m1),
r1d5 AS (SELECT max(abs(a.w - b.w)) AS d FROM r1s5 a JOIN r1s4 b USING (age_group, gender)),
r1s6m0 AS (SELECT x.age_group, x.gender, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.age_group) AS w FROM r1s5 x JOIN margins t ON t.variable = 'age_group' AND t.level = x.age_group),
r1s6m1 AS (SELECT x.age_group, x.gender, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.gender) AS w FROM r1s6m0 x JOIN margins t ON t.variable = 'gender' AND t.level = x.gender),
r1s6 AS (SELECT * FROM r1s6m1),
r1d6 AS (SELECT max(abs(a.w - b.w)) AS d FROM r1s6 a JOIN r1s5 b USING (age_group, gender)),
r1s7m0 AS (SELECT x.age_group, x.gender, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.age_group) AS w FROM r1s6 x JOIN margins t ON t.variable = 'age_group' AND t.level = x.age_group),
r1s7m1 AS (SELECT x.age_group, x.gender, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.gender) AS w FROM r1s7m0 x JOIN margins t ON t.variable = 'gender' AND t.level = x.gender),
r1s7 AS (SELECT * FROM r1s7m1),
r1d7 AS (SELECT max(abs(a.w - b.w)) AS d FROM r1s7 a JOIN r1s6 b USING (age_group, gender)),
r1s8m0 AS (SELECT x.age_group, x.gender, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.age_group) AS w FROM r1s7 x JOIN margins t ON t.variable = 'age_group' AND t.level = x.age_group),
r1s8m1 AS (SELECT x.age_group, x.gender, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.gender) AS w FROM r1s8m0 x JOIN margins t ON t.variable = 'gender' AND t.level = x.gender),
r1s8 AS (SELECT * FROM r1s8m1),
r1d8 AS (SELECT max(abs(a.w - b.w)) AS d FROM r1s8 a JOIN r1s7 b USING (age_group, gender)),
r1pick AS (SELECT CASE WHEN (SELECT d FROM r1d1) < 1 THEN 1 WHEN (SELECT d FROM r1d2) < 1 THEN 2 WHEN (SELECT d FROM r1d3) < 1 THEN 3 WHEN (SELECT d FROM r1d4) < 1 THEN 4 WHEN (SELECT d FROM r1d5) < 1 THEN 5 WHEN (SELECT d FROM r1d6) < 1 THEN 6 WHEN (SELECT d FROM r1d7) < 1 THEN 7 ELSE 8 END AS k),
r1cells AS (SELECT f.age_group, f.gender, f.w / c.w AS factor FROM (SELECT age_group, gender, w, 1 AS k FROM r1s1 UNION ALL SELECT age_group, gender, w, 2 AS k FROM r1s2 UNION ALL SELECT age_group, gender, w, 3 AS k FROM r1s3 UNION ALL SELECT age_group, gender, w, 4 AS k FROM r1s4 UNION ALL SELECT age_group, gender, w, 5 AS k FROM r1s5 UNION ALL SELECT age_group, gender, w, 6 AS k FROM r1s6 UNION ALL SELECT age_group, gender, w, 7 AS k FROM r1s7 UNION ALL SELECT age_group, gender, w, 8 AS k FROM r1s8) f JOIN r1c0 c USING (age_group, gender) WHERE f.k = (SELECT k FROM r1pick)),
wr AS (SELECT w.*, CASE WHEN w.final_wt IS NOT NULL THEN w.final_wt * c.factor END AS wt_rake FROM wf w LEFT JOIN r1cells c USING (age_group, gender)),
p1ord AS (SELECT wt_rake AS v, row_number() OVER (ORDER BY wt_rake) - 1 AS r FROM wr WHERE wt_rake IS NOT NULL),
p1n AS (SELECT count(*) AS n FROM p1ord),
p1pct AS (SELECT p, ((n - 1) * p) // 100 AS lo, ((n - 1) * p) % 100 AS rem FROM range(0, 101) t(p), p1n),
p1pv AS (SELECT CAST(q.p AS INTEGER) AS percent, x.v + (q.rem / 100.0) * (coalesce(y.v, x.v) - x.v) AS value FROM p1pct q JOIN p1ord x ON x.r = q.lo LEFT JOIN p1ord y ON y.r = q.lo + 1 AND q.rem > 0),
t1b AS (SELECT (SELECT value FROM p1pv WHERE percent = 1) AS L, (SELECT value FROM p1pv WHERE percent = 99) AS U),
t1x AS (SELECT sum(CASE WHEN wt_rake < L - 1e-12 * abs(L) THEN wt_rake - L WHEN wt_rake > U + 1e-12 * abs(U) THEN wt_rake - U ELSE 0 END) AS excess, count(*) FILTER (WHERE wt_rake IS NOT NULL AND wt_rake >= L - 1e-12 * abs(L) AND wt_rake <= U + 1e-12 * abs(U)) AS inside FROM wr, t1b),
t1out AS (SELECT s.*, b.L AS lower, b.U AS upper, CASE WHEN s.wt_rake IS NULL THEN NULL WHEN s.wt_rake < b.L - 1e-12 * abs(b.L) THEN b.L WHEN s.wt_rake > b.U + 1e-12 * abs(b.U) THEN b.U ELSE s.wt_rake + x.excess / x.inside END AS wt_rake_trim FROM wr s, t1b b, t1x x),
wsc AS (SELECT studyid, chsa_pre_2023, hh_id, age_group, gender, base_wt, adj1, adj2, final_wt, wt_rake, wt_rake_trim FROM t1out),
bm AS (
  SELECT 'age_group' AS variable, age_group AS level, coalesce(sum(wt_rake_trim), 0) AS freq FROM wsc WHERE age_group IS NOT NULL GROUP BY age_group
  UNION ALL SELECT 'gender', gender, coalesce(sum(wt_rake_trim), 0) FROM wsc WHERE gender IS NOT NULL GROUP BY gender
  UNION ALL SELECT * FROM (SELECT 'chsa_pre_2023', CAST(chsa_pre_2023 AS VARCHAR), coalesce(sum(wt_rake_trim), 0) AS freq
                           FROM wsc WHERE chsa_pre_2023 IS NOT NULL GROUP BY chsa_pre_2023) WHERE freq <> 0
),
ssw AS (
  SELECT s.*, CASE WHEN m.level IS NOT NULL THEN 1.0 END AS final_wt
  FROM complete_self s LEFT JOIN (SELECT level FROM bm WHERE variable = 'chsa_pre_2023') m ON m.level = CAST(s.chsa_pre_2023 AS VARCHAR)
),
bl AS (
  SELECT studyid, 2 AS upld_survey_type, chsa_pre_2023, age_group, gender, final_wt, wt_rake_trim, wt_rake_trim AS final_wt2 FROM wsc
  UNION ALL
  SELECT studyid, 1, chsa_pre_2023, age_group, gender, final_wt, CAST(NULL AS DOUBLE), final_wt FROM ssw
),
r2c0 AS (SELECT age_group, gender, chsa_pre_2023, sum(final_wt2) AS w FROM bl WHERE final_wt2 IS NOT NULL AND age_group IS NOT NULL AND gender IS NOT NULL AND chsa_pre_2023 IS NOT NULL GROUP BY ALL),
r2s1m0 AS (SELECT x.age_group, x.gender, x.chsa_pre_2023, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.age_group) AS w FROM r2c0 x JOIN bm t ON t.variable = 'age_group' AND t.level = x.age_group),
r2s1m1 AS (SELECT x.age_group, x.gender, x.chsa_pre_2023, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.gender) AS w FROM r2s1m0 x JOIN bm t ON t.variable = 'gender' AND t.level = x.gender),
r2s1m2 AS (SELECT x.age_group, x.gender, x.chsa_pre_2023, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.chsa_pre_2023) AS w FROM r2s1m1 x JOIN bm t ON t.variable = 'chsa_pre_2023' AND t.level = CAST(x.chsa_pre_2023 AS VARCHAR)),
r2s1 AS (SELECT * FROM r2s1m2),
r2d1 AS (SELECT max(abs(a.w - b.w)) AS d FROM r2s1 a JOIN r2c0 b USING (age_group, gender, chsa_pre_2023)),
r2s2m0 AS (SELECT x.age_group, x.gender, x.chsa_pre_2023, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.age_group) AS w FROM r2s1 x JOIN bm t ON t.variable = 'age_group' AND t.level = x.age_group),
r2s2m1 AS (SELECT x.age_group, x.gender, x.chsa_pre_2023, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.gender) AS w FROM r2s2m0 x JOIN bm t ON t.variable = 'gender' AND t.level = x.gender),
r2s2m2 AS (SELECT x.age_group, x.gender, x.chsa_pre_2023, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.chsa_pre_2023) AS w FROM r2s2m1 x JOIN bm t ON t.variable = 'chsa_pre_2023' AND t.level = CAST(x.chsa_pre_2023 AS VARCHAR)),
r2s2 AS (SELECT * FROM r2s2m2),
r2d2 AS (SELECT max(abs(a.w - b.w)) AS d FROM r2s2 a JOIN r2s1 b USING (age_group, gender, chsa_pre_2023)),
r2s3m0 AS (SELECT x.age_group, x.gender, x.chsa_pre_2023, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.age_group) AS w FROM r2s2 x JOIN bm t ON t.variable = 'age_group' AND t.level = x.age_group),
r2s3m1 AS (SELECT x.age_group, x.gender, x.chsa_pre_2023, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.gender) AS w FROM r2s3m0 x JOIN bm t ON t.variable = 'gender' AND t.level = x.gender),
r2s3m2 AS (SELECT x.age_group, x.gender, x.chsa_pre_2023, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.chsa_pre_2023) AS w FROM r2s3m1 x JOIN bm t ON t.variable = 'chsa_pre_2023' AND t.level = CAST(x.chsa_pre_2023 AS VARCHAR)),
r2s3 AS (SELECT * FROM r2s3m2),
r2d3 AS (SELECT max(abs(a.w - b.w)) AS d FROM r2s3 a JOIN r2s2 b USING (age_group, gender, chsa_pre_2023)),
r2s4m0 AS (SELECT x.age_group, x.gender, x.chsa_pre_2023, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.age_group) AS w FROM r2s3 x JOIN bm t ON t.variable = 'age_group' AND t.level = x.age_group),
r2s4m1 AS (SELECT x.age_group, x.gender, x.chsa_pre_2023, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.gender) AS w FROM r2s4m0 x JOIN bm t ON t.variable = 'gender' AND t.level = x.gender),
r2s4m2 AS (SELECT x.age_group, x.gender, x.chsa_pre_2023, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.chsa_pre_2023) AS w FROM r2s4m1 x JOIN bm t ON t.variable = 'chsa_pre_2023' AND t.level = CAST(x.chsa_pre_2023 AS VARCHAR)),
r2s4 AS (SELECT * FROM r2s4m2),
r2d4 AS (SELECT max(abs(a.w - b.w)) AS d FROM r2s4 a JOIN r2s3 b USING (age_group, gender, chsa_pre_2023)),
r2s5m0 AS (SELECT x.age_group, x.gender, x.chsa_pre_2023, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.age_group) AS w FROM r2s4 x JOIN bm t ON t.variable = 'age_group' AND t.level = x.age_group),
r2s5m1 AS (SELECT x.age_group, x.gender, x.chsa_pre_2023, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.gender) AS w FROM r2s5m0 x JOIN bm t ON t.variable = 'gender' AND t.level = x.gender),
r2s5m2 AS (SELECT x.age_group, x.gender, x.chsa_pre_2023, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.chsa_pre_2023) AS w FROM r2s5m1 x JOIN bm t ON t.variable = 'chsa_pre_2023' AND t.level = CAST(x.chsa_pre_2023 AS VARCHAR)),
r2s5 AS (SELECT * FROM r2s5m2),
r2d5 AS (SELECT max(abs(a.w - b.w)) AS d FROM r2s5 a JOIN r2s4 b USING (age_group, gender, chsa_pre_2023)),
r2s6m0 AS (SELECT x.age_group, x.gender, x.chsa_pre_2023, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.age_group) AS w FROM r2s5 x JOIN bm t ON t.variable = 'age_group' AND t.level = x.age_group),
r2s6m1 AS (SELECT x.age_group, x.gender, x.chsa_pre_2023, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.gender) AS w FROM r2s6m0 x JOIN bm t ON t.variable = 'gender' AND t.level = x.gender),
r2s6m2 AS (SELECT x.age_group, x.gender, x.chsa_pre_2023, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.chsa_pre_2023) AS w FROM r2s6m1 x JOIN bm t ON t.variable = 'chsa_pre_2023' AND t.level = CAST(x.chsa_pre_2023 AS VARCHAR)),
r2s6 AS (SELECT * FROM r2s6m2),
r2d6 AS (SELECT max(abs(a.w - b.w)) AS d FROM r2s6 a JOIN r2s5 b USING (age_group, gender, chsa_pre_2023)),
r2s7m0 AS (SELECT x.age_group, x.gender, x.chsa_pre_2023, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.age_group) AS w FROM r2s6 x JOIN bm t ON t.variable = 'age_group' AND t.level = x.age_group),
r2s7m1 AS (SELECT x.age_group, x.gender, x.chsa_pre_2023, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.gender) AS w FROM r2s7m0 x JOIN bm t ON t.variable = 'gender' AND t.level = x.gender),
r2s7m2 AS (SELECT x.age_group, x.gender, x.chsa_pre_2023, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.chsa_pre_2023) AS w FROM r2s7m1 x JOIN bm t ON t.variable = 'chsa_pre_2023' AND t.level = CAST(x.chsa_pre_2023 AS VARCHAR)),
r2s7 AS (SELECT * FROM r2s7m2),
r2d7 AS (SELECT max(abs(a.w - b.w)) AS d FROM r2s7 a JOIN r2s6 b USING (age_group, gender, chsa_pre_2023)),
r2s8m0 AS (SELECT x.age_group, x.gender, x.chsa_pre_2023, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.age_group) AS w FROM r2s7 x JOIN bm t ON t.variable = 'age_group' AND t.level = x.age_group),
r2s8m1 AS (SELECT x.age_group, x.gender, x.chsa_pre_2023, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.gender) AS w FROM r2s8m0 x JOIN bm t ON t.variable = 'gender' AND t.level = x.gender),
r2s8m2 AS (SELECT x.age_group, x.gender, x.chsa_pre_2023, x.w * t.freq / sum(x.w) OVER (PARTITION BY x.chsa_pre_2023) AS w FROM r2s8m1 x JOIN bm t ON t.variable = 'chsa_pre_2023' AND t.level = CAST(x.chsa_pre_2023 AS VARCHAR)),
r2s8 AS (SELECT * FROM r2s8m2),
r2d8 AS (SELECT max(abs(a.w - b.w)) AS d FROM r2s8 a JOIN r2s7 b USING (age_group, gender, chsa_pre_2023)),
r2pick AS (SELECT CASE WHEN (SELECT d FROM r2d1) < 1 THEN 1 WHEN (SELECT d FROM r2d2) < 1 THEN 2 WHEN (SELECT d FROM r2d3) < 1 THEN 3 WHEN (SELECT d FROM r2d4) < 1 THEN 4 WHEN (SELECT d FROM r2d5) < 1 THEN 5 WHEN (SELECT d FROM r2d6) < 1 THEN 6 WHEN (SELECT d FROM r2d7) < 1 THEN 7 ELSE 8 END AS k),
r2cells AS (SELECT f.age_group, f.gender, f.chsa_pre_2023, f.w / c.w AS factor FROM (SELECT age_group, gender, chsa_pre_2023, w, 1 AS k FROM r2s1 UNION ALL SELECT age_group, gender, chsa_pre_2023, w, 2 AS k FROM r2s2 UNION ALL SELECT age_group, gender, chsa_pre_2023, w, 3 AS k FROM r2s3 UNION ALL SELECT age_group, gender, chsa_pre_2023, w, 4 AS k FROM r2s4 UNION ALL SELECT age_group, gender, chsa_pre_2023, w, 5 AS k FROM r2s5 UNION ALL SELECT age_group, gender, chsa_pre_2023, w, 6 AS k FROM r2s6 UNION ALL SELECT age_group, gender, chsa_pre_2023, w, 7 AS k FROM r2s7 UNION ALL SELECT age_group, gender, chsa_pre_2023, w, 8 AS k FROM r2s8) f JOIN r2c0 c USING (age_group, gender, chsa_pre_2023) WHERE f.k = (SELECT k FROM r2pick)),
br AS (SELECT b.*, CASE WHEN b.final_wt2 IS NOT NULL THEN b.final_wt2 * c.factor END AS wt_rake2 FROM bl b LEFT JOIN r2cells c USING (age_group, gender, chsa_pre_2023)),
p2ord AS (SELECT wt_rake2 AS v, row_number() OVER (ORDER BY wt_rake2) - 1 AS r FROM br WHERE wt_rake2 IS NOT NULL),
p2n AS (SELECT count(*) AS n FROM p2ord),
p2pct AS (SELECT p, ((n - 1) * p) // 100 AS lo, ((n - 1) * p) % 100 AS rem FROM range(0, 101) t(p), p2n),
p2pv AS (SELECT CAST(q.p AS INTEGER) AS percent, x.v + (q.rem / 100.0) * (coalesce(y.v, x.v) - x.v) AS value FROM p2pct q JOIN p2ord x ON x.r = q.lo LEFT JOIN p2ord y ON y.r = q.lo + 1 AND q.rem > 0),
t2b AS (SELECT round_even((SELECT value FROM p2pv WHERE percent = 1), 3) AS L, floor((SELECT value FROM p2pv WHERE percent = 100)) AS U),
t2x AS (SELECT sum(CASE WHEN wt_rake2 < L - 1e-12 * abs(L) THEN wt_rake2 - L WHEN wt_rake2 > U + 1e-12 * abs(U) THEN wt_rake2 - U ELSE 0 END) AS excess, count(*) FILTER (WHERE wt_rake2 IS NOT NULL AND wt_rake2 >= L - 1e-12 * abs(L) AND wt_rake2 <= U + 1e-12 * abs(U)) AS inside FROM br, t2b),
t2out AS (SELECT s.*, b.L AS lower, b.U AS upper, CASE WHEN s.wt_rake2 IS NULL THEN NULL WHEN s.wt_rake2 < b.L - 1e-12 * abs(b.L) THEN b.L WHEN s.wt_rake2 > b.U + 1e-12 * abs(b.U) THEN b.U ELSE s.wt_rake2 + x.excess / x.inside END AS wt_rake2_trim FROM br s, t2b b, t2x x),
delivered AS (SELECT * FROM t2out)
SELECT studyid, wt1 FROM wb
