WITH cells AS (
    SELECT *, sum(n) OVER (PARTITION BY true_label) AS support, sum(n) OVER (PARTITION BY predicted_label) AS predictions
    FROM ({{confusion_matrix}})
), scores AS (
    SELECT true_label::VARCHAR AS label, coalesce(n / nullif(predictions, 0), 0) AS p, coalesce(n / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, support::BIGINT AS support
    FROM cells
    WHERE true_label = predicted_label
)
SELECT label, p AS precision_score, r AS recall_score, f AS f1_score, support FROM scores
UNION ALL
SELECT 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM scores HAVING count(*) > 0
UNION ALL
SELECT 'weighted', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support), sum(support)::BIGINT
FROM scores HAVING count(*) > 0
