"""Exact DuckDB reference queries for :mod:`rankcast.llm.queries`. They enumerate all pairs, so use small tables."""

from string import ascii_lowercase, ascii_uppercase

# Links are symmetric, so every linked id is also reachable from itself.
_COMPONENT_ROOTS_CTE = """
reached AS (
    SELECT id, other FROM links
    UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other),
roots AS (SELECT id, min(other) AS root FROM reached GROUP BY id)"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
lowered AS (SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS text FROM documents),
worded AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
placed AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM worded),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id AS id, b.doc_id AS other FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))),{_COMPONENT_ROOTS_CTE},
degrees AS (SELECT id AS doc_id, count(*) AS degree FROM links GROUP BY id)
SELECT doc_id, n_shingles, coalesce(root, doc_id) AS component_id, coalesce(degree, 0) AS n_links
FROM sizes LEFT JOIN degrees USING (doc_id) LEFT JOIN roots ON id = doc_id"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE
vectors AS (SELECT vec_id AS id, label, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM vectors
    WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
      AND len(list_filter(vector, lambda x: x <> 0)) > 0),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector) AND a.id <> b.id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.93),{_COMPONENT_ROOTS_CTE},
degrees AS (SELECT id, count(*) AS degree FROM links GROUP BY id)
SELECT id AS vec_id, coalesce(degree, 0) AS n_links, coalesce(root, id) AS component_id, id = component_id AS kept
FROM vectors LEFT JOIN degrees USING (id) LEFT JOIN roots USING (id)"""
