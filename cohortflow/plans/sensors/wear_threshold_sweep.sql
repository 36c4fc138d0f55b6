SELECT min_bouts::INTEGER AS min_bouts, cutoff, count(id) AS kept_days,
       count(*) FILTER (valid_bouts = min_bouts) AS days_at_threshold, count(DISTINCT id) AS wearers,
       avg(if(cutoff = 0.192, mvpa192_bouts, mvpa110_bouts)) AS mean_active_bouts
FROM (SELECT range AS min_bouts, unnest([0.110, 0.192]::DOUBLE[]) AS cutoff FROM range(1, 289))
LEFT JOIN ({{daily_activity_counts}}) ON valid_bouts >= min_bouts
GROUP BY min_bouts, cutoff
