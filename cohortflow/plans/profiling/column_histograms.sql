WITH cells AS (
    SELECT *, min(value) OVER own AS low, max(value) OVER own - min(value) OVER own AS span, [0, 31, 50, 80, 100] AS edges
    FROM ({{numeric_cells}})
    WHERE value IS NOT NULL
    WINDOW own AS (PARTITION BY column_name)
), binned AS (
    SELECT 'count' AS scheme, column_name, if(span = 0, 0, least(floor(round(20 * (value - low) / span, 9)), 19))::BIGINT AS bin,
           low + bin * span / 20 AS lower_edge, low + (bin + 1) * span / 20 AS upper_edge
    FROM cells WHERE is_measure
    UNION ALL
    SELECT 'width', column_name, floor(value)::BIGINT AS bin, bin, bin + 1
    FROM cells WHERE column_name = 'age' OR starts_with(column_name, 'pciat_')
    UNION ALL
    SELECT 'edges', column_name, (value >= 31)::INT + (value >= 50)::INT + (value >= 80)::INT AS bin, edges[bin + 1], edges[bin + 2]
    FROM cells WHERE column_name = 'pciat_total' AND value BETWEEN 0 AND 100
)
SELECT *, count(*) AS n FROM binned GROUP BY ALL
