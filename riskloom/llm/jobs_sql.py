"""DuckDB reference queries for the corpus jobs that can be fully expressed in SQL."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
), split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT a.doc_id, other FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 90 * (a.n_shingles + b.n_shingles - n)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION SELECT reachable.doc_id, other FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles,
    (SELECT min(reached) FROM reachable WHERE reachable.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), sizes AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), frequent AS MATERIALIZED (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang,
            unnest(flatten([[words[i:i + k] FOR i IN range(1, len(words) - k + 1)] FOR k IN range(4)])) AS words
        FROM pieces)
    GROUP BY ALL HAVING f >= 30
), inside AS (
    SELECT lang, f, len(words) AS size, unnest([words[1:2], words[2:3], words[3:4], words[1:3], words[2:4]]) AS part
    FROM frequent
), scored AS (
    SELECT p.lang, array_to_string(p.words, ' ') AS phrase, p.f AS a, head.f AS l, tail.f AS r,
        (2000000::HUGEINT * p.f // (head.f + tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM frequent) p
    JOIN frequent head ON head.lang = p.lang AND head.words = p.words[:k]
    JOIN frequent tail ON tail.lang = p.lang AND tail.words = p.words[k + 1:]
    ANTI JOIN inside i ON i.lang = p.lang AND i.part = p.words AND i.size > len(p.words) AND 100 * i.f >= 80 * p.f
    QUALIFY row_number() OVER (PARTITION BY p.lang, p.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN sizes USING (lang) QUALIFY rank <= 2000
"""

_LLOYD_ITERATION = """
assigned{0} AS MATERIALIZED (
    SELECT vec_id, point, (list_position(distances, list_min(distances)) - 1)::INT AS cluster,
        list_min(distances)::BIGINT AS distance
    FROM (
        SELECT *, [list_sum([(x - c[i]) * (x - c[i]) FOR x, i IN point]) FOR c IN centres] AS distances
        FROM (SELECT *, (SELECT list(centre ORDER BY cluster) FROM centroids{0}) AS centres FROM points))
), centroids{1} AS MATERIALIZED (
    SELECT cluster, [coalesce(floor(list_avg([p[i] FOR p IN members]))::BIGINT, x) FOR x, i IN centre] AS centre
    FROM centroids{0} LEFT JOIN (SELECT cluster, list(point) AS members FROM assigned{0} GROUP BY ALL) USING (cluster)
)"""

EMBEDDING_CLUSTERS = f"""
WITH points AS MATERIALIZED (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids0 AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1 AS cluster, point AS centre
    FROM points QUALIFY cluster < 40
), {", ".join(_LLOYD_ITERATION.format(iteration, iteration + 1) for iteration in range(6))}
SELECT vec_id, cluster, distance, sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
    sum(distance) OVER ()::BIGINT AS inertia, sha256(array_to_string(centre, ',')) AS centroid_sha256
FROM assigned5 JOIN centroids5 USING (cluster)
"""
