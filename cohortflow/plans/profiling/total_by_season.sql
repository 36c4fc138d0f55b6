SELECT pciat_season, count(*) AS n, avg(pciat_total) AS mean, stddev_samp(pciat_total) AS sd,
       min(pciat_total) AS minimum, quantile_cont(pciat_total, 0.25) AS q1, median(pciat_total) AS median,
       quantile_cont(pciat_total, 0.75) AS q3, max(pciat_total) AS maximum
FROM (SELECT DISTINCT id, pciat_season, pciat_total FROM participants)
WHERE pciat_season IS NOT NULL AND pciat_total IS NOT NULL
GROUP BY pciat_season
