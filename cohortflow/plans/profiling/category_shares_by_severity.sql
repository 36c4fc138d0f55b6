SELECT sii, column_name, category, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY sii, column_name) AS share
FROM (
    SELECT DISTINCT id, sii, sex::VARCHAR AS sex, round_even(internet_hours, 0)::BIGINT::VARCHAR AS internet_hours, enroll_season
    FROM participants
    WHERE sii IS NOT NULL
) UNPIVOT (category FOR column_name IN (sex, internet_hours, enroll_season))
GROUP BY sii, column_name, category
