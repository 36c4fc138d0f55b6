SELECT * FROM ({{packed_participants}}) WHERE id NOT IN (SELECT id FROM ({{scored_measures}}) WHERE deviations > 5)
