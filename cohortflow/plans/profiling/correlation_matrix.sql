WITH cells AS (
    SELECT * FROM ({{numeric_cells}}) WHERE is_measure OR column_name IN ('age', 'sex')
), pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS n,
           nullif(corr(a.value, b.value), 'nan') AS r
    FROM cells a JOIN cells b ON a.id = b.id AND a.column_name < b.column_name
    GROUP BY ALL
)
SELECT *, coalesce(round(abs(r), 9) >= 0.8 AND round(abs(r), 9) < 1, false) AS strong,
       coalesce(round(abs(r), 9) >= 0.9 AND round(abs(r), 9) < 1, false) AS very_strong
FROM pairs
