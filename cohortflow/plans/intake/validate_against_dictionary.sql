WITH cells AS (
    SELECT 'participants' AS cohort, *
    FROM (SELECT DISTINCT COLUMNS(*)::VARCHAR FROM participants) UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'new_participants', *
    FROM (SELECT DISTINCT COLUMNS(*)::VARCHAR FROM new_participants) UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(*)))
), fields AS (
    SELECT unnest(['participants', 'new_participants']) AS cohort, field_name,
           list_transform(string_split(allowed_values, ','), lambda entry: trim(entry, ' ')) AS allowed
    FROM data_dictionary
), checked AS (
    SELECT cohort, field_name, count(value) AS non_nulls, count(wrong) AS invalid, count(DISTINCT wrong) AS distinct_invalid
    FROM (
        SELECT *, CASE WHEN allowed IS NULL THEN NULL
                       WHEN field_name = 'id' OR ends_with(field_name, '_season') THEN if(list_contains(allowed, value), NULL, value)
                       ELSE if(list_contains(try_cast(allowed AS DOUBLE[]), try_cast(value AS DOUBLE)), NULL, value) END AS wrong
        FROM cells JOIN fields USING (cohort, field_name)
    )
    GROUP BY ALL
)
SELECT cohort, field_name, non_nulls IS NOT NULL AS present, non_nulls, invalid, distinct_invalid
FROM fields LEFT JOIN checked USING (cohort, field_name)
