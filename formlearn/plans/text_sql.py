"""The expected results of the exact jobs in `text`, as DuckDB SQL."""

from formlearn.plans.inputs_sql import answer_words, usable_rows, with_split, words

DOCUMENT_VOCABULARY = f"""
    SELECT word, row_number() OVER (ORDER BY word) - 1 AS word_id
    FROM (SELECT DISTINCT unnest({words("text")}) AS word FROM documents)"""

EXTENDED_VOCABULARY = f"""
    SELECT word, word_id, false AS is_new FROM known_words
    UNION ALL
    SELECT word,
        (SELECT coalesce(max(word_id), -1) FROM known_words) + row_number() OVER (ORDER BY word),
        true
    FROM (SELECT unnest({answer_words()}) AS word FROM responses
          EXCEPT SELECT word FROM known_words)"""

WORD_IDS = f"""
    WITH texts AS (
        SELECT row_id, row_number() OVER () AS serial, {answer_words(["usage_text"])} AS found
        FROM new_responses),
    encoded AS (
        SELECT serial, list(word_id ORDER BY place) AS ids
        FROM (SELECT serial, unnest(found) AS word, generate_subscripts(found, 1) AS place
              FROM texts)
        LEFT JOIN known_words USING (word) GROUP BY serial)
    SELECT row_id, coalesce(ids, []) AS word_ids, len(word_ids) - list_count(word_ids) AS n_unknown
    FROM texts LEFT JOIN encoded USING (serial)"""

BAG_OF_WORDS = f"""
    WITH used AS (
        SELECT row_id, split, unnest({answer_words()}) AS word FROM {with_split(usable_rows())}),
    vocabulary AS (
        SELECT word, row_number() OVER (ORDER BY word) - 1 AS word_id
        FROM (SELECT DISTINCT word FROM used WHERE split = 'train'))
    SELECT row_id, word, word_id, split, count(*) AS n
    FROM used JOIN vocabulary USING (word) GROUP BY ALL"""
