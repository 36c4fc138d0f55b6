WITH counts AS (
    SELECT 'participants' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM participants
    UNION ALL BY NAME SELECT 'new_participants' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM new_participants
    UNION ALL BY NAME SELECT 'actigraphy' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM actigraphy
    UNION ALL BY NAME SELECT 'new_actigraphy' AS table_name, count(*) AS n, count(COLUMNS(*)) FROM new_actigraphy
)
SELECT table_name, column_name, n - known AS null_count, known AS non_null_count, (n - known) / nullif(n, 0) AS null_share,
       sum(n - known) OVER (PARTITION BY table_name)::BIGINT AS table_nulls,
       row_number() OVER (PARTITION BY table_name ORDER BY known, column_name)::INTEGER AS position
FROM counts UNPIVOT (known FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n))))
