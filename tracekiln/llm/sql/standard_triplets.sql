-- For every 50th id, five positives with three negatives each at 50% to 95% of their score.
WITH usable AS MATERIALIZED (
    SELECT row_number() OVER () AS number, vec_id, label,
        [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS MATERIALIZED (
    SELECT anchor.number, anchor.vec_id AS anchor_id, other.vec_id,
        anchor.label = other.label AS alike,
        list_inner_product(anchor.vector, other.vector)::BIGINT AS score
    FROM usable AS anchor, usable AS other
    WHERE anchor.vec_id % 50 = 0
), positives AS (
    SELECT *, row_number() OVER (PARTITION BY number ORDER BY score DESC, vec_id) AS place
    FROM scores WHERE alike AND vec_id IS DISTINCT FROM anchor_id
    QUALIFY place <= 5
)
SELECT positive.anchor_id, positive.vec_id AS positive_id,
    row_number() OVER (
        PARTITION BY number, place ORDER BY negative.score DESC, negative.vec_id)::INT AS rank,
    negative.vec_id AS negative_id, positive.score AS positive_score,
    negative.score AS negative_score
FROM positives AS positive JOIN scores AS negative USING (number)
WHERE NOT negative.alike
    AND 100 * negative.score BETWEEN 50 * positive.score AND 95 * positive.score
QUALIFY rank <= 3
