WITH days AS (
    SELECT id, count(enmo) >= 150 AS was_valid, count(filled) >= 150 AS is_valid, count_if(filled >= 0.192) AS vigorous
    FROM (SELECT *, coalesce(enmo, if(run_size < 8, run_value, NULL)) AS filled FROM ({{bout_grid}}))
    GROUP BY id, day
)
SELECT id, count(*) FILTER (was_valid) AS valid_days_before, count(*) FILTER (is_valid) AS valid_days,
       avg(vigorous) FILTER (is_valid AND vigorous > 0) AS mvpa192
FROM (SELECT DISTINCT id FROM actigraphy) LEFT JOIN days USING (id)
GROUP BY id
