"""Reference DuckDB queries for some of the corpus jobs, run over views of their input tables."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_SPLIT_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"

BENCHMARK_CONTAMINATION = f"""
WITH items AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id, {_ALPHANUMERIC_WORDS} AS w FROM benchmark
),
windows AS (
    SELECT item_id, least(len(w), 10) AS size,
        unnest([array_to_string(w[i:i + 9], ' ') FOR i IN range(1, greatest(len(w) - 8, 2))]) AS run
    FROM items WHERE len(w) > 0
),
docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS w FROM documents),
runs AS (
    SELECT doc_id, size, unnest(range(1, len(w) - size + 2)) AS start,
        unnest([array_to_string(w[i:i + size - 1], ' ') FOR i IN range(1, len(w) - size + 2)])
            AS run
    FROM docs JOIN (SELECT DISTINCT size FROM windows) ON size <= len(w)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
    FROM runs JOIN windows USING (size, run)
),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_WHITESPACE_SPLIT_WORDS} AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS run
    FROM docs WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS overlap
    FROM shingles x JOIN shingles y USING (run) WHERE x.doc_id != y.doc_id GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * overlap >= 85 * (x.size + y.size - overlap)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""

# All columns of `score_document_likelihoods` except the subword score. DuckDB has no CRC-32, so
# this also reads a `folds` view with `doc_id` and `held_out`.
WORD_LIKELIHOODS = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WHITESPACE_SPLIT_WORDS}, ' end')) AS token
    FROM documents JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT n FROM totals) AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT n + v + 1 FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [CAST(floor(1024 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        CAST(coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.v, c.v)]), 0) AS BIGINT) AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""
