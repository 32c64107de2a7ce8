-- All pairs of texts that share a shingle are measured, and ids spread along the links until none gets further.
WITH RECURSIVE texts AS (
    SELECT doc_id, dense_rank() OVER (ORDER BY text) AS node, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT node, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT DISTINCT node, words FROM texts)
), shingles AS (
    SELECT DISTINCT node,
        string_agg(word, ' ') OVER (PARTITION BY node ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
            AS shingle
    FROM placed
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT node, count(*) AS size FROM shingles GROUP BY node
), links AS (
    SELECT source, target
    FROM (SELECT a.node AS source, b.node AS target, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes own ON own.node = source
    JOIN sizes other ON other.node = target
    WHERE 100 * shared >= 80 * (own.size + other.size - shared)
), reached(node, doc_id) AS (
    SELECT node, min(doc_id) FROM texts JOIN sizes USING (node) GROUP BY node
    UNION
    SELECT target, doc_id FROM reached JOIN links ON source = node
)
SELECT texts.doc_id, coalesce(size, 0) AS n_shingles, if(size IS NULL, texts.doc_id, least_id) AS component_id
FROM texts
LEFT JOIN sizes USING (node)
LEFT JOIN (SELECT node, min(doc_id) AS least_id FROM reached GROUP BY node) USING (node)
