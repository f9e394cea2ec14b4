"""What some corpus jobs compute under their default settings, stated a second time in plain DuckDB SQL.

The statements measure every distance and visit every term. They share no logic with the jobs, so the tests compare
the two.
"""

_FINITE_VECTORS_CTE = """
finite AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda value: isfinite(value))) = len(embedding))"""

_ASSIGNMENT_CTE = """
assigned_{step} AS MATERIALIZED (
    SELECT row_no, part, entry, sum((value - centre) * (value - centre)) AS distance
    FROM components JOIN codebooks_{step} USING (part, place) GROUP BY row_no, part, entry
    QUALIFY row_number() OVER (PARTITION BY row_no, part ORDER BY distance, entry) = 1)"""

_CENTROID_UPDATE_CTE = """
codebooks_{following} AS MATERIALIZED (
    SELECT part, entry, place, coalesce((total - (total % n + n) % n) // n, centre) AS centre
    FROM codebooks_{step} LEFT JOIN (
        SELECT part, entry, place, sum(value) AS total, count(*) AS n
        FROM assigned_{step} JOIN components USING (row_no, part) GROUP BY ALL) USING (part, entry, place))"""

_ITERATION_CTES = ",".join(
    f"{_ASSIGNMENT_CTE},{_CENTROID_UPDATE_CTE}".format(step=step, following=step + 1)
    for step in range(6)
)

VECTOR_CODES_SQL = f"""
WITH {_FINITE_VECTORS_CTE},
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY vec_id, vector) - 1 AS row_no,
        greatest((max(len(vector)) OVER () + 7) // 8, 1) AS width
    FROM finite),
components AS MATERIALIZED (
    SELECT row_no, i // width AS part, i % width AS place, floor(4096 * coalesce(vector[i + 1], 0))::HUGEINT AS value
    FROM (SELECT *, unnest(range(8 * width)) AS i FROM numbered)),
codebooks_0 AS (SELECT part, row_no AS entry, place, value AS centre FROM components WHERE row_no < 16),
{_ITERATION_CTES},{_ASSIGNMENT_CTE.format(step=6)},
coded AS (
    SELECT row_no, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance) AS error
    FROM assigned_6 GROUP BY row_no)
SELECT vec_id, code, try_cast(error AS BIGINT) AS error,
    try_cast(sum(error) OVER (PARTITION BY label) AS BIGINT) AS label_error,
    (SELECT sha256(string_agg(centre::VARCHAR, ',' ORDER BY part, entry, place)) FROM codebooks_6) AS codebooks_sha256
FROM coded JOIN numbered USING (row_no)
"""

NEAREST_VECTORS_SQL = f"""
WITH {_FINITE_VECTORS_CTE},
usable AS (
    SELECT vec_id, max(vector) AS vector FROM finite
    WHERE len(list_filter(vector, lambda value: value != 0)) > 0 GROUP BY vec_id),
products AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
        list_sum(list_transform(list_zip(asked.vector, other.vector), lambda pair: pair[1] * pair[2])) AS score
    FROM usable asked JOIN usable other ON asked.vec_id != other.vec_id
    WHERE asked.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM products QUALIFY rank <= 20
"""

SOURCE_DIVERGENCES_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
sources AS (SELECT DISTINCT lang, source FROM docs),
uses AS MATERIALIZED (
    SELECT row_no, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
vocabulary AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (count(*) + 2) // sum(count(*) + 2) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT row_no) >= 10),
counts AS (
    SELECT lang, source, term, q, count(row_no) AS n
    FROM sources JOIN vocabulary USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL),
shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p FROM counts),
differences AS (
    SELECT lang, own.source, 'pair' AS part, other.source AS item, 0 AS f
    FROM sources own JOIN sources other USING (lang) WHERE own.source != other.source
    UNION ALL
    SELECT lang, own.source, 'pair', other.source, (own.p - other.p) * (own.p - other.p) // (own.p + other.p)
    FROM shares own JOIN shares other USING (lang, term) WHERE own.source != other.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, sum(f)::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM differences GROUP BY lang, source, part, item QUALIFY part = 'pair' OR rank <= 10
"""
