WITH recorded AS (
    SELECT id, relative_date_pciat::BIGINT * 17280 + time_of_day // 5000000000 AS slot, max(enmo) AS reading
    FROM ({{worn_samples}})
    GROUP BY ALL
), span AS (
    SELECT id, unnest(range(min(slot), max(slot) + 1)) AS slot FROM recorded GROUP BY id
), numbered AS (
    SELECT *, count(reading) OVER (PARTITION BY id ORDER BY slot) AS run_id FROM span LEFT JOIN recorded USING (id, slot)
)
SELECT id, make_timestamp(floor(slot / 60)::BIGINT * 300000000) AS bout_start,
       count(*) AS slots, count(reading) AS observed_slots, avg(run_size) AS mean_run_size
FROM (SELECT *, count(*) OVER (PARTITION BY id, run_id) AS run_size FROM numbered)
GROUP BY ALL
