"""Brute-force DuckDB reference queries over the corpus tables for some of the jobs in ``plans``."""

import string

_LOWER_CASE = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_TERMS = rf"unnest(regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

SIMILAR_DOCUMENT_GROUPS = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place, len(list) AS total
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+') AS list FROM documents)),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM words
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(total - 4, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS (
    SELECT src, dst
    FROM (SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL)
    JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)),
reach AS (SELECT doc_id, doc_id AS met FROM documents UNION SELECT doc_id, dst FROM reach JOIN links ON src = met)
SELECT doc_id, n_shingles, min(met) AS component_id, (SELECT count(*) FROM links WHERE src = sizes.doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id) GROUP BY sizes.doc_id, n_shingles
"""

TRAINING_TRIPLETS = """
WITH usable AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::double)) AS vector FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scored AS (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS alike,
           list_dot_product(a.vector, b.vector)::bigint AS score
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id WHERE a.vec_id % 50 = 0),
positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score,
           row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id)::int AS positive_rank
    FROM scored WHERE alike QUALIFY positive_rank <= 5)
SELECT anchor_id, positive_id,
       row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id)::int AS rank,
       vec_id AS negative_id, positive_score, score AS negative_score, positive_rank
FROM positives JOIN scored USING (anchor_id)
WHERE NOT alike AND 100 * score BETWEEN 50 * positive_score AND 95 * positive_score
QUALIFY rank <= 3
"""

BENCHMARK_MATCHES = f"""
WITH counts AS (SELECT *, count(*) AS tf FROM (SELECT doc_id, {_TERMS} AS term FROM documents) GROUP BY ALL),
lengths AS (
    SELECT doc_id, sum(tf) AS n, count(*) OVER () AS n_documents, sum(sum(tf)) OVER () AS n_terms
    FROM counts GROUP BY doc_id),
worth AS (
    SELECT doc_id, term,
           floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::bigint
               * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * n_documents // n_terms))) AS points
    FROM counts JOIN lengths USING (doc_id))
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY sum(points) DESC, doc_id)::int AS rank, doc_id,
       sum(points)::bigint AS score
FROM (SELECT item_id, {_TERMS} AS term FROM benchmark) JOIN worth USING (term)
GROUP BY item_id, doc_id HAVING score > 0 QUALIFY rank <= 10
"""
