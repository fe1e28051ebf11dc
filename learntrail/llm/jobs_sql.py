"""DuckDB reference queries for the corpus jobs with exact results. The tests compare each job against its query."""

_ASCII_LOWER_TEMPLATE = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_LOWER_TEXT = _ASCII_LOWER_TEMPLATE.format("text")
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_SPLIT_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+')"
_LINE_KEY = _ASCII_LOWER_TEMPLATE.format(
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width, unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM items WHERE width > 0
),
passages AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place FROM passages JOIN windows USING (passage)
),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(listed), 0) AS n_items,
       sha256(coalesce(array_to_string(listed, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""

REMAINING_LINES = f"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (SELECT *, {_LINE_KEY} AS key FROM lines),
judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3 AND doc_id < max(doc_id) OVER same AS goes
    FROM keyed WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

SHINGLE_COMPONENTS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WHITESPACE_SPLIT_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i : i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
overlaps_found AS (
    SELECT one.doc_id, other.doc_id AS other_id, count(*) AS shared
    FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT found.doc_id, other_id
    FROM overlaps_found AS found JOIN sizes AS one USING (doc_id) JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * shared >= 75 * (one.n + other.n - shared)
),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM sizes
    UNION SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n AS n_shingles, min(other_id) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

LARGEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT asked.vec_id AS query_id, found.vec_id, list_dot_product(asked.vector, found.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS found ON asked.vec_id <> found.vec_id WHERE asked.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""
