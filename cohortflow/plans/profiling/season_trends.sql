WITH seasons AS (
    SELECT DISTINCT id, unnest(['physical', 'fgc', 'bia']) AS block, unnest([physical_season, fgc_season, bia_season]) AS season
    FROM participants
)
SELECT column_name AS measure, season, count(*) AS n,
       if(min(value) < max(value), regr_slope(pciat_total, value), NULL) AS slope,
       if(min(value) < max(value), regr_intercept(pciat_total, value), NULL) AS intercept
FROM ({{numeric_cells}}) JOIN seasons USING (id)
WHERE split_part(column_name, '_', 1) = block AND season IS NOT NULL AND value + pciat_total IS NOT NULL
GROUP BY ALL
