"""Brute-force DuckDB SQL versions of two corpus reports. They compare all pairs and don't scale."""

TOP_INNER_PRODUCTS_SQL = """
WITH whole AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM whole query JOIN whole other ON query.vec_id % 20 = 0 AND query.vec_id <> other.vec_id
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 20
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
sets AS (
    SELECT doc_id, if(len(words) < 2, words,
        list_distinct([pair[1] || ' ' || pair[2] FOR pair IN list_zip(words, words[2:])])) AS pairs
    FROM split
),
members AS (SELECT doc_id, len(pairs) AS size, unnest(pairs) AS pair FROM sets),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id FROM members one JOIN members other USING (pair)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.doc_id
)
SELECT doc_id, len(pairs) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY ALL) lowest
    USING (doc_id)
"""
