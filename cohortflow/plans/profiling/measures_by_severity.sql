WITH cells AS (
    SELECT * FROM ({{numeric_cells}}) WHERE (is_measure OR column_name = 'age') AND sii IS NOT NULL AND value IS NOT NULL
), quartiles AS (
    SELECT sii, column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM cells
    GROUP BY ALL
), fenced AS (
    SELECT *, value BETWEEN round(q1 - 1.5 * (q3 - q1), 9) AND round(q3 + 1.5 * (q3 - q1), 9) AS inside
    FROM cells JOIN quartiles USING (sii, column_name)
)
SELECT sii, column_name, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd, q1, median, q3,
       min(value) FILTER (inside) AS whisker_low, max(value) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY ALL
