SELECT id, make_timestamp(bout * 300000000) AS bout_start, samples, enmo, run_id, run_size,
       coalesce(enmo, if(run_size < 8 AND samples >= 30, 0, NULL)) AS zero_filled,
       coalesce(enmo, if(run_size < 8, run_value, NULL)) AS forward_filled
FROM ({{bout_grid}})
