-- The cuts are counted in code points directly, and a text is taken to be restored unchanged.
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, length(coalesce(text, '')) AS n,
        list_transform([1, 9, 17, 25], lambda place: ('0x' || substr(sha256(concat('1:', doc_id)), place, 8))::BIGINT)
            AS draws
    FROM documents
), cut AS (
    SELECT *,
        least(draws[1] % (n + 1), draws[2] % (n + 1)) AS early,
        greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS late,
        CASE
            WHEN n = 0 OR regexp_matches(body, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
            WHEN draws[4] % 100 < 20 THEN 'spm'
            ELSE 'psm'
        END AS form
    FROM drawn
), pieces AS (
    SELECT *,
        '<P>' || substr(body, 1, early) AS head,
        '<M>' || substr(body, early + 1, late - early) AS middle,
        '<S>' || substr(body, late + 1) AS tail
    FROM cut
)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, early) AS prefix_chars,
    if(form = 'plain', NULL, late - early) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN head || tail || middle WHEN 'spm' THEN tail || head || middle ELSE body END)
        AS output_sha256,
    sha256(body) AS restored_sha256
FROM pieces
