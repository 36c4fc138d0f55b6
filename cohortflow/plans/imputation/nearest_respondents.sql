SELECT id, row_number() OVER (PARTITION BY id ORDER BY round(20 * mean_square, 9), neighbour_id) AS position,
       neighbour_id, sqrt(20 * mean_square) AS distance
FROM ({{respondent_distances}})
QUALIFY position <= 5
