WITH people AS ({{labelled_screen_time}}), labels AS (
    SELECT list_distinct(list(true_label) || list(predicted_label)) AS seen FROM people
), cells AS (
    SELECT true_label, unnest(seen) AS predicted_label FROM (SELECT seen, unnest(seen) AS true_label FROM labels)
)
SELECT true_label, predicted_label, count(id) AS n, predicted_label - true_label AS signed_error,
       sum(count(id)) OVER (PARTITION BY predicted_label - true_label)::BIGINT AS error_rows
FROM cells LEFT JOIN people USING (true_label, predicted_label)
GROUP BY true_label, predicted_label
