WITH days AS (
    SELECT id, count(*) FILTER (enmo >= 0.192) AS vigorous, count(*) FILTER (enmo >= 0.110) AS moderate,
           count(*) FILTER (covered_anglez > 0) AS raised
    FROM ({{bout_grid}})
    GROUP BY id, day
    HAVING count_if(enmo IS NOT NULL OR (run_size < 8 AND run_id > 0 AND run_id < last_run)) >= 150
)
SELECT id, count(vigorous) AS valid_days, coalesce(avg(vigorous), 0) AS mvpa192,
       coalesce(avg(moderate), 0) AS mvpa110, coalesce(avg(raised), 0) AS positive_anglez
FROM (SELECT DISTINCT id FROM actigraphy) LEFT JOIN days USING (id)
GROUP BY id
