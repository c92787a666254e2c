-- Age on 2023-12-31 with a 365.25-day year.
WITH /*current*/
SELECT * FROM ages
