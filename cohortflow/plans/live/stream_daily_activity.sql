SELECT * FROM ({{daily_activity_counts}})
