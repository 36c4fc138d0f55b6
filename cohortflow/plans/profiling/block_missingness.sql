WITH cells AS (
    SELECT * FROM (SELECT DISTINCT id AS person, age AS own_age, COLUMNS(*)::VARCHAR FROM participants)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (person, own_age))))
), blocks AS (
    SELECT 'all' AS block, * FROM cells
    UNION ALL
    SELECT split_part(name, '_', 1), * FROM cells WHERE contains(name, '_') AND NOT ends_with(name, '_season')
), people AS (
    SELECT block, own_age AS age, (count(*) - count(value))::INTEGER AS missing, count(*)::INTEGER AS block_columns
    FROM blocks
    GROUP BY block, own_age, person
)
SELECT *, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY block, age) AS share
FROM people
GROUP BY block, age, missing, block_columns
