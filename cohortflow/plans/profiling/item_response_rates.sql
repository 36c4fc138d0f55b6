SELECT age, right(column_name, 2)::INTEGER AS item, count(*) AS n, count(value) AS answered, count(value) / count(*) AS rate,
       sum(count(value)) OVER (PARTITION BY age) / count(*) AS mean_items_answered
FROM ({{numeric_cells}})
WHERE regexp_full_match(column_name, 'pciat_\d+')
GROUP BY age, column_name
