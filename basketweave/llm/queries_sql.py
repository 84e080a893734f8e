"""Reference DuckDB SQL for selected queries over the ``documents`` and ``embeddings`` tables."""

_FOLDED = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATES = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_FOLDED.format("text")}, '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(w) - 4, 1)), lambda i: array_to_string(w[i + 1:i + 5], ' ')
    )) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS both_hold
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * both_hold >= 75 * (a.size + b.size - both_hold)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
), partners AS (
    SELECT one AS doc_id, count(*) AS others FROM links WHERE one <> other GROUP BY one
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id,
    coalesce(max(partners.others), 0) AS n_links
FROM reachable LEFT JOIN sizes USING (doc_id) LEFT JOIN partners USING (doc_id)
GROUP BY doc_id, size
"""

_STRIPPED = r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"

REPEATED_LINES = f"""
WITH texts AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place FROM texts
), keyed AS MATERIALIZED (
    SELECT *, {_FOLDED.format(_STRIPPED)} AS line_key FROM lines
), shared AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT doc_id, line, place, coalesce(doc_id < keeper, false) AS goes
    FROM keyed LEFT JOIN shared USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

_FINITE_VECTORS = """
vectors AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)"""

# Exact ground truth. The approximate graph search finds nearly all of these neighbours.
EXACT_NEAREST_VECTORS = f"""
WITH {_FINITE_VECTORS}, usable AS (FROM vectors WHERE len(list_filter(v, lambda x: x <> 0)) > 0)
SELECT q.vec_id AS query_id,
    (row_number() OVER (PARTITION BY q.vec_id ORDER BY list_distance(q.v, c.v), c.vec_id))::INT
        AS rank,
    c.vec_id, list_distance(q.v, c.v) AS score
FROM usable q JOIN usable c ON q.vec_id <> c.vec_id AND len(q.v) = len(c.v)
WHERE q.vec_id % 100 = 0
QUALIFY rank <= 10
"""

_LLOYD_ROUND = """
assigned_{0} AS MATERIALIZED (
    SELECT vec_id, cluster, p, c,
        list_sum(list_transform(p, lambda x, i: (x - c[i]) * (x - c[i])))::BIGINT AS distance
    FROM points, centroids_{0}
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
), centroids_{1} AS (
    SELECT cluster, coalesce(list(mean ORDER BY i) FILTER (i > 0), any_value(c)) AS c
    FROM centroids_{0} LEFT JOIN (
        SELECT cluster, i, floor(sum(p[i]) / count(*))::BIGINT AS mean
        FROM assigned_{0}, range(1, 65) places(i) GROUP BY ALL
    ) USING (cluster)
    GROUP BY cluster
)"""

VECTOR_CLUSTERS = f"""
WITH {_FINITE_VECTORS}, points AS MATERIALIZED (
    SELECT vec_id, list_transform(v, lambda x: floor(256 * x)::BIGINT) AS p
    FROM vectors WHERE len(v) = 64
), centroids_0 AS (
    SELECT (row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1)::INT AS cluster, p AS c
    FROM points QUALIFY cluster < 40
), {",".join(_LLOYD_ROUND.format(i, i + 1) for i in range(6))}
SELECT vec_id, cluster, distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(c, ',')) AS centroid_sha256
FROM assigned_5
"""
