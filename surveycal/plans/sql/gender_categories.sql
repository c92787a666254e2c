-- All recodes of each person: full outer join of the four parts on studyid.
WITH /*current*/
SELECT coalesce(s.studyid, p.studyid, g.studyid, b.studyid) AS studyid,
  s.* EXCLUDE (studyid), p.* EXCLUDE (studyid), g.* EXCLUDE (studyid), b.* EXCLUDE (studyid)
FROM sex s
FULL OUTER JOIN primary_gender p ON p.studyid = s.studyid
FULL OUTER JOIN gflags g ON g.studyid = coalesce(s.studyid, p.studyid)
FULL OUTER JOIN gbinary b ON b.studyid = coalesce(s.studyid, p.studyid, g.studyid)
