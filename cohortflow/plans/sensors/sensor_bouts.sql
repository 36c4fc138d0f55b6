SELECT id, make_timestamp(bout * 300000000) AS bout_start, count(*) AS samples,
       avg(x) AS x, avg(y) AS y, avg(z) AS z, avg(enmo) AS enmo, avg(anglez) AS anglez,
       avg(light) AS light, avg(battery_voltage) AS battery_voltage,
       if(count(*) >= 30, avg(anglez), NULL) AS covered_anglez
FROM ({{worn_samples}})
GROUP BY id, bout
