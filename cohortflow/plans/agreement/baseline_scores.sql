SELECT strategy, target, count(value) AS n, prediction, avg((value - prediction) ^ 2) AS mse
FROM (VALUES ('mode', 'sii'), ('mean', 'pciat_total'), ('median', 'pciat_total')) AS wanted(strategy, target)
JOIN (
    SELECT column_name AS target, unnest(['mode', 'mean', 'median']) AS strategy, unnest([most_frequent, mean, median]) AS prediction
    FROM ({{describe_columns}})
) USING (strategy, target)
JOIN ({{numeric_cells}}) ON column_name = target
GROUP BY ALL
