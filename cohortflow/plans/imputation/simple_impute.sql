WITH labelled AS (SELECT DISTINCT * FROM participants), filled AS (
    SELECT cohort, id,
           coalesce(physical_bmi, (SELECT avg(physical_bmi) FROM labelled)) AS physical_bmi,
           coalesce(physical_weight, (SELECT median(physical_weight) FROM labelled)) AS physical_weight,
           coalesce(internet_hours, (SELECT internet_hours FROM labelled GROUP BY 1 ORDER BY count(internet_hours) DESC, 1 LIMIT 1)) AS internet_hours,
           coalesce(bia_season, (SELECT bia_season FROM labelled GROUP BY 1 ORDER BY count(bia_season) DESC, 1 LIMIT 1)) AS bia_season,
           coalesce(fgc_pu, 0) AS fgc_pu,
           list_count([raw.physical_bmi, raw.physical_weight, raw.internet_hours, len(raw.bia_season), raw.fgc_pu]) AS observed
    FROM ({{both_cohorts}}) raw
)
SELECT * EXCLUDE observed,
       (list_count([physical_bmi, physical_weight, internet_hours, len(bia_season), fgc_pu]) - observed)::INTEGER AS cells_filled
FROM filled
