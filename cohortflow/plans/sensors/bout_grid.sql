-- Every bout of each wearer's worn span, empty ones included, with its run.
WITH recorded AS (
    SELECT id, bout, count(*) AS samples, avg(enmo) AS enmo, avg(anglez) AS anglez FROM ({{worn_samples}}) GROUP BY ALL
), span AS (
    SELECT id, unnest(range(min(bout), max(bout) + 1)) AS bout FROM recorded GROUP BY id
), numbered AS (
    SELECT id, bout, floor(bout / 288)::INTEGER AS day, coalesce(samples, 0) AS samples, enmo,
           if(samples >= 30, anglez, NULL) AS covered_anglez,
           count(enmo) OVER (PARTITION BY id ORDER BY bout) AS run_id
    FROM span LEFT JOIN recorded USING (id, bout)
)
SELECT *, count(*) OVER run AS run_size, max(enmo) OVER run AS run_value, max(run_id) OVER (PARTITION BY id) AS last_run
FROM numbered
WINDOW run AS (PARTITION BY id, run_id)
