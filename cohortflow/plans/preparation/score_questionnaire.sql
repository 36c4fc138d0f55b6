WITH answers AS ({{item_answers}}), skipped AS (
    SELECT id, item, overall
    FROM (SELECT DISTINCT id FROM answers) CROSS JOIN (SELECT item, avg(answer) AS overall FROM answers GROUP BY item)
    ANTI JOIN answers USING (id, item)
), nearest AS (
    SELECT skipped.id, skipped.item, answer
    FROM skipped JOIN ({{respondent_distances}}) USING (id)
    JOIN answers ON answers.id = neighbour_id AND answers.item = skipped.item
    QUALIFY row_number() OVER (PARTITION BY skipped.id, skipped.item ORDER BY round(mean_square, 9), neighbour_id) <= 5
), completed AS (
    SELECT id, item, coalesce(avg(answer), overall) AS answer, 1 AS filled
    FROM skipped LEFT JOIN nearest USING (id, item)
    GROUP BY id, item, overall
    UNION ALL
    SELECT *, 0 FROM answers
), totals AS (
    SELECT id, sum(filled)::INTEGER AS items_filled, round(sum(answer), 9) AS pciat_total FROM completed GROUP BY id
)
SELECT *, if(pciat_total < 100, (pciat_total >= 30)::INTEGER + (pciat_total >= 49)::INTEGER + (pciat_total >= 79)::INTEGER, NULL) AS sii
FROM (SELECT id, item, answer FROM completed) PIVOT (any_value(answer) FOR item IN (
    pciat_01, pciat_02, pciat_03, pciat_04, pciat_05, pciat_06, pciat_07, pciat_08, pciat_09, pciat_10,
    pciat_11, pciat_12, pciat_13, pciat_14, pciat_15, pciat_16, pciat_17, pciat_18, pciat_19, pciat_20
)) JOIN totals USING (id)
