"""DuckDB reference queries for the corpus jobs, written without their indexes and optimizations."""

import string

_LOWERCASE_TEXT_EXPR = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORDS_EXPR = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_DOCUMENT_WORDS_CTE = f"""docs AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
places AS (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM docs)"""

# Covers only the columns of `document_licenses` that do not depend on the non-base templates.
LICENSE_NAME_MENTIONS = f"""
WITH {_DOCUMENT_WORDS_CTE},
mentions AS (
    SELECT doc_id, place, CASE word || ' ' || lead(word) OVER onward
        WHEN 'mit license' THEN 'mit'
        WHEN 'apache license' THEN 'apache'
        WHEN 'general public' THEN if(lead(word, 2) OVER onward = 'license', 'gpl', NULL)
        END AS name
    FROM places WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY name IS NOT NULL)
SELECT doc_id, any_value(len(words)) AS n_words, count(name) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT name, ',' ORDER BY name), '') AS base_labels
FROM docs LEFT JOIN mentions USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_OVERLAP = f"""
WITH {_DOCUMENT_WORDS_CTE},
items AS (
    SELECT item_id::VARCHAR AS item, {_WORDS_EXPR} AS words, least(len(words), 13) AS width
    FROM benchmark WHERE width > 0),
windows AS (
    SELECT item, width, unnest([array_to_string(words[i + 1:i + width], ' ')
                                FOR i IN range(len(words) - width + 1)]) AS passage
    FROM items),
onward AS (
    SELECT doc_id, place, word,
        concat_ws(' ', {", ".join(f"lead(word, {i}) OVER text" for i in range(13))}, '') AS ahead
    FROM places WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT doc_id, item, unnest(range(place, place + width)) AS hit FROM (
        FROM onward JOIN windows ON width = 13 AND ahead = passage || ' ' UNION ALL
        FROM onward JOIN windows ON width < 13 AND starts_with(ahead, passage || ' ')))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(hits.n_items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INTEGER + 1]
                     FOR i IN range(1, 160, 5)], '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
"""
