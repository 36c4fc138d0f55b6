WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(
        if(len(words) = 1, words, [words[place] || ' ' || words[place + 1] FOR place IN range(1, len(words))])
    ) AS shingles
    FROM split
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT own.doc_id AS reached, other.doc_id AS further
    FROM members AS own JOIN members AS other USING (shingle)
    GROUP BY own.doc_id, other.doc_id, own.size, other.size
    HAVING 100 * count(*) >= 80 * (own.size + other.size - count(*))
), paths AS (
    SELECT doc_id, doc_id AS reached FROM sets
    UNION
    SELECT doc_id, further FROM paths JOIN links USING (reached)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM paths GROUP BY doc_id) USING (doc_id)
