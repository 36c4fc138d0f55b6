SELECT DISTINCT 'participants' AS cohort, * FROM participants
UNION ALL BY NAME
SELECT DISTINCT 'new_participants' AS cohort, * FROM new_participants
