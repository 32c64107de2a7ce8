-- Every order of the five filters is applied to every document.
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
        list_filter([
            if(len(words) < 200, 'A', NULL),
            if(100 * len(list_distinct(words)) < 50 * len(words), 'B', NULL),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', NULL),
            if(regexp_matches(body, '[#$%&*|]'), 'D', NULL),
            if(min(doc_id) OVER (PARTITION BY body) < doc_id, 'E', NULL)
        ], lambda letter: letter IS NOT NULL) AS fails,
        EXISTS (FROM labels WHERE labels.doc_id = texts.doc_id AND quality = 1) AS good,
        EXISTS (FROM labels WHERE labels.doc_id = texts.doc_id AND toxic = 1) AS toxic
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), fates AS (
    SELECT *, coalesce(list_min(list_transform(fails, lambda letter: strpos(filter_order, letter))), 6) AS gone_at
    FROM judged, orders
), steps AS (
    SELECT part, filter_order, step::INTEGER AS step,
        count(*) FILTER (gone_at > step) AS kept,
        count(*) FILTER (gone_at = step) AS removed,
        count(*) FILTER (gone_at < step AND list_contains(fails, filter_order[step])) AS redundant,
        count(*) FILTER (fails = [filter_order[step]]) AS unique_fails,
        count(*) FILTER (gone_at = step AND good) AS good_lost,
        count(*) FILTER (gone_at = step AND toxic) AS toxic_lost
    FROM fates, range(1, 6) AS numbers(step)
    GROUP BY part, filter_order, numbers.step
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM steps
