-- One row per distinct participant and numeric column.
SELECT id, own_age AS age, own_class AS sii, own_total AS pciat_total, column_name, value,
       column_name NOT IN ('age', 'sex', 'sii') AND NOT starts_with(column_name, 'pciat_') AS is_measure
FROM (
    SELECT DISTINCT id, age AS own_age, sii AS own_class, pciat_total AS own_total,
           COLUMNS(lambda name: name != 'id' AND NOT ends_with(name, '_season'))::DOUBLE
    FROM participants
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id, own_age, own_class, own_total))))
