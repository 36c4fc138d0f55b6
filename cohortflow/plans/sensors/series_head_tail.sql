WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY relative_date_pciat, time_of_day, step) AS place,
           count(*) OVER (PARTITION BY id) AS n
    FROM actigraphy
)
SELECT id, side, position::INTEGER AS position,
       make_timestamp(relative_date_pciat::BIGINT * 86400000000 + time_of_day // 1000) AS sample_time,
       step, enmo, anglez, non_wear_flag
FROM (SELECT *, unnest(['head', 'tail']) AS side, unnest([place, n + 1 - place]) AS position FROM placed)
WHERE position <= if(side = 'head', 30, 5)
