SELECT id, make_timestamp(epoch * 5000000) AS epoch_time, count(*) AS samples,
       sum(x) AS axis1, sum(y) AS axis2, sum(z) AS axis3, sqrt(sum(x) ^ 2 + sum(y) ^ 2 + sum(z) ^ 2) AS magnitude
FROM (SELECT *, relative_date_pciat::BIGINT * 17280 + round_even(time_of_day / 5e9, 0)::BIGINT AS epoch FROM actigraphy)
GROUP BY id, epoch
