WITH days AS (
    SELECT id, count_if(enmo >= 0.192) AS vigorous, count_if(enmo >= 0.110) AS moderate, count_if(covered_anglez > 0) AS raised
    FROM ({{bout_grid}})
    GROUP BY id, day
    HAVING count_if(enmo IS NOT NULL OR (samples >= 30 AND run_size < 8)) >= 150
)
SELECT id,
       coalesce(avg(nullif(vigorous, 0)), 0) AS mvpa192,
       coalesce(avg(nullif(moderate, 0)), 0) AS mvpa110,
       coalesce(avg(nullif(raised, 0)), 0) AS positive_anglez
FROM (SELECT DISTINCT id FROM actigraphy) LEFT JOIN days USING (id)
GROUP BY id
