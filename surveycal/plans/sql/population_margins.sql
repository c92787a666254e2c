-- Age and gender margins from the subtotal rows of the census cube.
WITH /*current*/
SELECT 'age_group' AS variable, age_label AS level, value AS freq FROM census_counts WHERE contains(gender_label, 'Total') AND NOT contains(age_label, 'Total')
UNION ALL
SELECT 'gender', gender_label, value FROM census_counts WHERE contains(age_label, 'Total') AND NOT contains(gender_label, 'Total')
