-- Each language's 2,000 strongest phrases of two to five words that occur 100 times, from all word sequences.
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
               )) AS piece
        FROM documents
    )
), places AS (
    SELECT lang, words[place:place + 4] AS ahead FROM (SELECT *, generate_subscripts(words, 1) AS place FROM pieces)
), counts AS MATERIALIZED (
    SELECT lang, array_to_string(ahead[:size], ' ') AS phrase, size, count(*) AS f
    FROM (SELECT *, generate_subscripts(ahead, 1) AS size FROM places)
    GROUP BY ALL
    HAVING f >= 100
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), cuts AS (
    SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS k
    FROM counts c
    WHERE NOT EXISTS (
        SELECT 1 FROM counts longer
        WHERE longer.lang = c.lang AND longer.size > c.size AND longer.f >= c.f
          AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' ')
    )
), weakest AS (
    SELECT cuts.lang, cuts.phrase, a, x.f AS l, y.f AS r, n,
           ((1000 * a::HUGEINT * n) // (x.f::HUGEINT * y.f))::BIGINT AS score
    FROM cuts
    JOIN totals ON totals.lang = cuts.lang
    JOIN counts x ON x.lang = cuts.lang AND x.phrase = array_to_string(words[:k], ' ')
    JOIN counts y ON y.lang = cuts.lang AND y.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM weakest
QUALIFY rank <= 2000
