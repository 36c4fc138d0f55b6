SELECT id, sii, bia_bmr
FROM (
    SELECT *, quantile_cont(bia_bmr, 0.25) OVER () AS q1, quantile_cont(bia_bmr, 0.75) OVER () AS q3
    FROM (SELECT DISTINCT id, sii, bia_bmr FROM participants)
)
WHERE bia_bmr IS NULL OR bia_bmr BETWEEN round(q1 - 1.5 * (q3 - q1), 9) AND round(q3 + 1.5 * (q3 - q1), 9)
