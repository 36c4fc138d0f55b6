SELECT id, column_name AS measure, value AS reading
FROM (
    SELECT * FROM ({{numeric_cells}})
    WHERE is_measure
    QUALIFY 2 * count(value) OVER (PARTITION BY column_name) >= count(*) OVER (PARTITION BY column_name)
)
QUALIFY count(value) OVER (PARTITION BY id) = count(*) OVER (PARTITION BY id)
