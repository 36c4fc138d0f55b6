SELECT DISTINCT id, list_avg([fgc_srl, fgc_srr]) AS reach,
       (reach >= CASE WHEN sex = 0 THEN 8 WHEN sex != 1 OR age < 5 THEN 'inf'::DOUBLE
                      WHEN age <= 10 THEN 9 WHEN age <= 14 THEN 10 ELSE 12 END)::INTEGER AS zone
FROM participants
