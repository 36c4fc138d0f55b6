SELECT column_name, count(value) AS n, sum(value) AS total, avg(value) AS mean, stddev_samp(value) AS sd,
       stddev_pop(value) AS sd_population, min(value) AS minimum, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS maximum,
       first(value ORDER BY times DESC, value) AS most_frequent
FROM (SELECT *, count(value) OVER (PARTITION BY column_name, value) AS times FROM ({{numeric_cells}}))
GROUP BY column_name
