WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), counts AS (
    SELECT lang, words[start : start + size - 1] AS words, count(*) AS a
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS start FROM pieces), range(1, 6) AS sizes(size)
    WHERE start + size - 1 <= len(words)
    GROUP BY ALL
), frequent AS (
    SELECT *, sum(a) FILTER (len(words) = 1) OVER (PARTITION BY lang)::BIGINT AS n FROM counts QUALIFY a >= 100
), scored AS (
    SELECT whole.*, head.a AS l, tail.a AS r, (1000::HUGEINT * whole.a * whole.n // l // r)::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words)))::INTEGER AS cut FROM frequent) AS whole
    JOIN frequent AS head ON head.lang = whole.lang AND head.words = whole.words[:cut]
    JOIN frequent AS tail ON tail.lang = whole.lang AND tail.words = whole.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, cut) = 1
), preceded AS (
    SELECT lang, words[2:] AS words, max({a: a, word: words[1]}) AS before FROM frequent GROUP BY ALL
), followed AS (
    SELECT lang, words[:-2] AS words, max({a: a, word: words[-1]}) AS after FROM frequent GROUP BY ALL
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(words, ' ')) AS rank,
       array_to_string(words, ' ') AS phrase, a, l, r, n, score, cut, before.word AS left_word, after.word AS right_word
FROM scored LEFT JOIN preceded USING (lang, words) LEFT JOIN followed USING (lang, words)
WHERE coalesce(greatest(before.a, after.a), 0) < a
QUALIFY rank <= 2000
