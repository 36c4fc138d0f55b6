SELECT id, day AS relative_date_pciat, count(enmo) AS valid_bouts,
       count(*) FILTER (enmo >= 0.192) AS mvpa192_bouts,
       count(*) FILTER (enmo >= 0.110) AS mvpa110_bouts,
       count(*) FILTER (covered_anglez > 0) AS positive_anglez_bouts,
       count(enmo) >= 150 AS is_valid
FROM ({{bout_grid}})
WHERE samples > 0
GROUP BY id, day
