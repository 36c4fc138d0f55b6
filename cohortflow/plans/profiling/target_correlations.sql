WITH pairs AS (
    SELECT column_name AS feature, value, unnest(['plain', 'log', 'square']) AS target_form,
           unnest([pciat_total, CASE WHEN pciat_total = 0 THEN -1 WHEN pciat_total > 0 THEN ln(pciat_total) END, pciat_total ^ 2]) AS target
    FROM ({{numeric_cells}})
    WHERE is_measure OR column_name IN ('age', 'sex')
)
SELECT *, row_number() OVER (PARTITION BY target_form ORDER BY round(abs_r, 9) DESC NULLS LAST, feature)::INTEGER AS position
FROM (
    SELECT target_form, feature, count(value + target) AS n, nullif(abs(corr(value, target)), 'nan') AS abs_r FROM pairs GROUP BY ALL
)
