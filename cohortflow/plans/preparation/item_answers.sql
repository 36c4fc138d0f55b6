-- One row per distinct participant and answered item.
SELECT id, item, answer
FROM (SELECT DISTINCT id, COLUMNS('^pciat_\d\d$') FROM participants)
UNPIVOT (answer FOR item IN (COLUMNS('^pciat_\d\d$')))
