SELECT DISTINCT id, age, internet_hours, sii, (sii + 0.5) / 4 AS target, pciat_total / 100 AS score,
       if(score BETWEEN 0 AND 1, (score > 0.25)::INTEGER + (score > 0.5)::INTEGER + (score > 0.75)::INTEGER, -1) AS score_class,
       abs(score - target) <= 0.125 AS near_target
FROM participants
WHERE pciat_total IS NOT NULL AND sii IS NOT NULL
