-- area_repair_summary, over the repair cohort of complete-answer sampled people.
WITH /*current*/
SELECT a.route, d.decided_by AS note, count(*) AS households, sum(c.members) AS members FROM decide d JOIN addr a USING (hh_id) JOIN conflicts c USING (hh_id) GROUP BY ALL
