-- The 20 documents with the highest whole-number BM25 score for each benchmark item.
WITH texts AS (
    SELECT true AS is_item, row_number() OVER () AS number, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, row_number() OVER (), doc_id, text FROM documents
), terms AS (
    SELECT is_item, number, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), counts AS MATERIALIZED (
    SELECT is_item, number, id, term, count(*) AS tf FROM terms GROUP BY ALL
), postings AS (
    SELECT *, sum(tf) OVER (PARTITION BY number) AS n, count(*) OVER (PARTITION BY term) AS df
    FROM counts WHERE NOT is_item
), corpus AS (
    SELECT count(DISTINCT number) AS all_documents, sum(tf) AS all_terms FROM postings
), scores AS (
    SELECT item.number, item.id AS item_id, posting.id AS doc_id, sum(
        item.tf * floor(1000 * ln((2 * all_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * posting.tf
           // (1000 * posting.tf + 12 * (75 + 25 * n * all_documents // all_terms)))
    )::BIGINT AS score
    FROM counts AS item JOIN postings AS posting USING (term), corpus
    WHERE item.is_item
    GROUP BY item.number, item.id, posting.number, posting.id
)
SELECT item_id, row_number() OVER (PARTITION BY number ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 20
