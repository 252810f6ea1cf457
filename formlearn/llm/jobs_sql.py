"""Equivalent DuckDB queries for the corpus jobs that can be expressed in SQL."""

import string

EXACT_COPIES = """
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
        doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""

_WORDS = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
    WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
    windows AS (
        SELECT coalesce(item_id::VARCHAR, '') AS item, size,
            unnest([words[i + 1:i + size] FOR i IN range(len(words) - size + 1)]) AS passage
        FROM items WHERE size > 0),
    passages AS (
        SELECT doc_id, size, unnest(range(len(words))) AS first,
            unnest([words[i + 1:i + size] FOR i IN range(len(words))]) AS passage
        FROM texts, (SELECT DISTINCT size FROM windows)),
    hits AS (
        SELECT doc_id, item, unnest(range(first, first + size)) AS place
        FROM passages JOIN windows USING (size, passage))
    SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        n_hit > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words"""

SOURCE_DIVERGENCES = rf"""
    WITH texts AS (
        SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang,
            coalesce(source, '') AS source,
            translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS text
        FROM documents),
    uses AS (
        SELECT doc, lang, source,
            unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts),
    vocabulary AS (
        SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
    sources AS (SELECT DISTINCT lang, source FROM texts),
    counts AS (SELECT lang, source, term, count(*) AS c FROM uses GROUP BY ALL),
    shares AS (
        SELECT lang, source, term, c,
            1 + 1000000000 * (coalesce(c, 0) + 1) // sum(coalesce(c, 0) + 1) OVER own AS p,
            1 + 1000000000 * (n + 1) // sum(n + 1) OVER own AS q
        FROM sources JOIN vocabulary USING (lang) LEFT JOIN counts USING (lang, source, term)
        WINDOW own AS (PARTITION BY lang, source)),
    sums AS (
        SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
        FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
    items AS (
        SELECT lang, source, 'pair' AS part, item, coalesce(value, 0)::BIGINT AS value
        FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
            LEFT JOIN sums USING (lang, source, item)
        WHERE source <> item
        UNION ALL
        SELECT lang, source, 'term', term, ((p - q) * (p - q) // q)::BIGINT
        FROM shares WHERE c > 0 AND p > q)
    SELECT *,
        row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
    FROM items QUALIFY part = 'pair' OR rank <= 200"""
