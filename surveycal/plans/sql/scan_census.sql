-- Census cube with dimensions named age_group and gender.
WITH /*current*/
SELECT age_label AS age_group, gender_label AS gender, value AS freq FROM census_counts
