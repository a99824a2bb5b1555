-- Each benchmark item's 50 best documents by integer BM25, from the scores of all pairs that share a term.
WITH occurrences AS (
    SELECT is_item, id,
           unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
           )) AS term
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), postings AS MATERIALIZED (
    SELECT id AS doc_id, term, count(*) AS tf FROM occurrences WHERE NOT is_item GROUP BY ALL
), sizes AS (
    SELECT doc_id, sum(tf)::BIGINT AS size FROM postings GROUP BY doc_id
), totals AS (
    SELECT count(*) AS documents, sum(size)::BIGINT AS terms FROM sizes
), weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, totals
    GROUP BY term, documents
), scores AS (
    SELECT item_id, doc_id,
           sum(weight * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * size * documents) // terms))))::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM occurrences WHERE is_item)
    JOIN weights USING (term) JOIN postings USING (term) JOIN sizes USING (doc_id), totals
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
