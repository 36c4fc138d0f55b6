WITH fitted AS (
    SELECT column_name AS measure, coalesce(avg(value), 0) AS centre, if(min(value) < max(value), stddev_pop(value), 1) AS scale
    FROM ({{numeric_cells}})
    WHERE is_measure
    GROUP BY ALL
), cells AS (
    SELECT * FROM (SELECT DISTINCT id, COLUMNS(lambda name: name != 'id' AND NOT ends_with(name, '_season'))::DOUBLE FROM new_participants)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE id)))
)
SELECT id, measure, (value - centre) / scale AS standardized, value AS restored FROM cells JOIN fitted USING (measure)
