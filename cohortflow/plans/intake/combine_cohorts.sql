WITH stacked AS (
    SELECT 'participants' AS cohort, * FROM participants UNION ALL BY NAME SELECT 'new_participants' AS cohort, * FROM new_participants
)
SELECT *
FROM (
    WITH participants AS (
        SELECT *, count(*) OVER (PARTITION BY cohort, id) AS copies, count(*) OVER (PARTITION BY id) AS id_rows,
               count(DISTINCT cohort) OVER (PARTITION BY id) = 2 AS in_both
        FROM stacked
    )
    {{packed_participants}}
)
