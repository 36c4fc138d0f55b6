SELECT cohort, id, coalesce(physical_height, avg(taught) OVER peers) AS height_by_mean,
       coalesce(physical_height, median(taught) OVER peers) AS height_by_median, physical_height IS NULL AS was_missing
FROM (SELECT *, if(cohort = 'participants', physical_height, NULL) AS taught FROM ({{both_cohorts}}))
WINDOW peers AS (PARTITION BY age, sex)
