-- The mean squared difference of every two respondents who share an item.
SELECT own.id, other.id AS neighbour_id, avg(pow(own.answer - other.answer, 2)) AS mean_square
FROM ({{item_answers}}) AS own JOIN ({{item_answers}}) AS other USING (item)
WHERE own.id != other.id
GROUP BY ALL
