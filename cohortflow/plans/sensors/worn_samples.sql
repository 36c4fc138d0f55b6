SELECT *, relative_date_pciat::BIGINT * 288 + time_of_day // 300000000000 AS bout
FROM actigraphy
WHERE non_wear_flag = 0
