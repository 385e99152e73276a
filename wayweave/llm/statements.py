"""DuckDB reference queries for tests, giving the expected output of selected jobs with default options."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT
            doc_id,
            unnest([array_to_string(w[i : i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))]) AS shingle
        FROM words WHERE len(w) > 0)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 90 * (x.n_shingles + y.n_shingles - n)),
reach(doc_id, other) AS (SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

URL_VERDICTS_SQL = """
WITH rules(rule_host, rule_path, rule_verdict) AS (VALUES
    ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
urls AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(rule_verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

EXACT_DUPLICATES_SQL = """
SELECT
    doc_id,
    max(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

BENCHMARK_OVERLAP_SQL = rf"""
WITH
items AS (SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM benchmark),
docs AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM documents),
windows AS (
    SELECT item_id, least(len(w), 10) AS n, unnest([w[i : i + 9] FOR i IN range(1, greatest(len(w) - 8, 2))]) AS phrase
    FROM items WHERE len(w) > 0),
phrases AS (
    SELECT
        doc_id,
        unnest(range(1, len(w) - n + 2)) AS place,
        unnest([w[i : i + n - 1] FOR i IN range(1, len(w) - n + 2)]) AS phrase
    FROM docs JOIN (SELECT DISTINCT n FROM windows) ON n <= len(w)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + n)) AS word
    FROM phrases JOIN windows USING (phrase))
SELECT
    doc_id,
    any_value(len(w)) AS n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest
    FROM pages)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    if(payload_bytes >= 1000 AND page_id < latest, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', latest, NULL) AS refers_to
FROM payloads
"""
