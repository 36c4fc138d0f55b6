SELECT *, 'kept' AS origin FROM ({{activity_features}}) WHERE id NOT IN (SELECT id FROM new_actigraphy)
UNION ALL
SELECT *, if(id IN (SELECT id FROM actigraphy), 'replaced', 'inserted')
FROM (WITH actigraphy AS (SELECT * FROM new_actigraphy) SELECT * FROM ({{activity_features}}))
