SELECT id,
       (reach >= CASE WHEN sex = 0 THEN 8 WHEN sex = 1 AND age >= 5 THEN 9 ELSE 'inf'::DOUBLE END)::INTEGER AS sr_zone,
       (fgc_cu >= CASE WHEN sex NOT IN (0, 1) THEN NULL
                       WHEN age <= 12 THEN [2, 4, 6, 9, 12, 15, 18][greatest(age - 5, 1)]
                       WHEN sex = 1 THEN 18 WHEN age = 13 THEN 21 ELSE 24 END)::INTEGER AS cu_zone,
       (fgc_pu >= CASE WHEN sex NOT IN (0, 1) THEN NULL WHEN age <= 6 THEN 2 + sex WHEN age <= 10 THEN age - 3
                       WHEN sex = 1 THEN 7 ELSE least(2 * age - 14, 18) END)::INTEGER AS pu_zone,
       (fgc_tl >= if(age <= 9, 6, 9))::INTEGER AS tl_zone,
       (paq >= if(age <= 13, 2.73, 2.75))::INTEGER AS paq_zone,
       (paq >= if(age <= 9, 6, 9))::INTEGER AS paq_zone_coded,
       sr_zone + cu_zone + pu_zone + tl_zone AS zone_total
FROM (SELECT DISTINCT *, list_avg([fgc_srl, fgc_srr]) AS reach, coalesce(paq_c_total, paq_a_total) AS paq FROM participants)
