-- Each measure value with its distance from the mean in deviations; a negative value counts as infinitely far.
SELECT id, sii, column_name, value,
       if(value < 0, 'inf'::DOUBLE, coalesce(abs(value - avg(value) OVER own) / nullif(stddev_pop(value) OVER own, 0), 0)) AS deviations
FROM ({{numeric_cells}})
WHERE is_measure
WINDOW own AS (PARTITION BY column_name)
