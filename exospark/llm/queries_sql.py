"""DuckDB reference implementations for the parts of the corpus queries that can be expressed in SQL."""

URL_RULES_SQL = r"""
WITH rules(action, domain, prefix) AS (VALUES
    ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, action AS verdict
FROM parts JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

BASE_QUALITY_SQL = r"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
runs AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
        AS run
    FROM placed),
repeated AS (SELECT doc_id, place FROM runs WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(8) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
"""

REPEATED_PASSAGES_SQL = """
WITH coded AS (SELECT doc_id, regexp_extract_all(hex(coalesce(text, '')), '..') AS bytes FROM documents),
placed AS (SELECT doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place FROM coded),
windows AS (
    SELECT *, string_agg(byte, '') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
        AS content
    FROM placed),
judged AS (
    SELECT doc_id, place, byte, strlen(content) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY content) AS repeats
    FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged),
marked AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""
