WITH grouped AS (
    SELECT *, true_label = predicted_label AS hit, unnest([age::VARCHAR, 'all']) AS age_group FROM ({{labelled_screen_time}})
), scales AS (
    SELECT age_group, list_sort(list_distinct(list(true_label) || list(predicted_label))) AS labels FROM grouped GROUP BY ALL
), placed AS (
    SELECT *, list_position(labels, true_label) AS i, list_position(labels, predicted_label) AS j,
           count(*) OVER (PARTITION BY age_group, true_label) AS class_size
    FROM grouped JOIN scales USING (age_group)
)
SELECT age_group, count(*) AS n,
       1 - avg((i - j) ^ 2) / nullif(var_pop(i) + var_pop(j) + (avg(i) - avg(j)) ^ 2, 0) AS kappa,
       avg(hit::INTEGER) AS accuracy, avg((abs(true_label - predicted_label) <= 1)::INTEGER) AS within_one,
       sum(hit::INTEGER / class_size) / count(DISTINCT true_label) AS balanced_accuracy,
       sum(hit::INTEGER * answers) / nullif(sum(answers), 0) AS weighted_accuracy
FROM placed
GROUP BY age_group
