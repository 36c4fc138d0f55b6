SELECT tree, id, count(*) AS samples, count(*) FILTER (non_wear_flag = 0) AS worn_samples,
       min(relative_date_pciat) AS first_day, max(relative_date_pciat) AS last_day,
       count(DISTINCT relative_date_pciat) AS days_recorded, has_participant
FROM (
    SELECT 'actigraphy' AS tree, *, id IN (SELECT id FROM participants) AS has_participant FROM actigraphy
    UNION ALL
    SELECT 'new_actigraphy', *, id IN (SELECT id FROM new_participants) FROM new_actigraphy
)
GROUP BY ALL
