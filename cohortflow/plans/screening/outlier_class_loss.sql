SELECT threshold, sii, count(*) AS rows_before, count(*) FILTER (worst <= threshold) AS rows_after,
       count(*) FILTER (worst > threshold) AS rows_lost
FROM (SELECT sii, max(deviations) AS worst, unnest([5, 10]) AS threshold FROM ({{scored_measures}}) GROUP BY id, sii)
WHERE sii IS NOT NULL
GROUP BY ALL
