"""DuckDB SQL reference implementations of selected queries, used to verify results in tests."""

SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT *, if(count(*) OVER fifty = 50, string_agg(word, ' ') OVER fifty, NULL) AS run
    FROM placed
    WINDOW fifty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (
    SELECT *, run IS NOT NULL AND min(doc_id) OVER (PARTITION BY run) < doc_id AS is_repeat
    FROM windows
),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged
)
SELECT
    doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

BM25_TOP_10_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM (SELECT DISTINCT item_id, text FROM benchmark)
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
),
postings AS (SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_item GROUP BY ALL),
corpus AS (SELECT count(DISTINCT doc_id) AS docs, sum(tf) AS total FROM postings),
gains AS (
    SELECT
        doc_id, term, tf,
        floor(1000 * ln((2 * docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS w,
        25 + 75 * sum(tf) OVER (PARTITION BY doc_id) * docs // total AS m
    FROM postings, corpus
),
scores AS (
    SELECT id AS item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM terms JOIN gains USING (term)
    WHERE is_item
    GROUP BY ALL
)
SELECT
    item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank,
    doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""
