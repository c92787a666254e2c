-- Completed birth dates of current rows.
WITH /*current*/
SELECT studyid, dob_num, dob FROM dates
