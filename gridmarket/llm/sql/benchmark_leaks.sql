WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION
    SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, md5(text) AS variant,
           regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM texts
), words AS (
    SELECT is_item, id, variant, len(words) AS n_words, generate_subscripts(words, 1) AS place,
           unnest(words) AS word
    FROM split
), runs AS (
    SELECT is_item, id, variant, n_words, list(word) OVER next_five AS run
    FROM words
    WINDOW next_five AS (
        PARTITION BY is_item, id, variant ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING
    )
), shingles AS (
    SELECT DISTINCT is_item, id, variant, array_to_string(run[:width], ' ') AS shingle
    FROM runs, generate_series(1, 5) AS widths(width)
    WHERE len(run) >= width AND (NOT is_item OR width = least(n_words, 5))
), items AS (
    SELECT id AS item_id, variant, shingle, count(*) OVER (PARTITION BY id, variant) AS n_shingles
    FROM shingles
    WHERE is_item
), contained AS (
    SELECT id AS doc_id, item_id, count(*) / n_shingles AS containment
    FROM shingles JOIN items USING (shingle)
    WHERE NOT is_item
    GROUP BY id, item_id, items.variant, n_shingles
    HAVING 100 * count(*) >= 80 * n_shingles
), found AS (
    SELECT doc_id, list_sort(list(DISTINCT item_id)) AS item_ids, max(containment) AS containment
    FROM contained
    GROUP BY doc_id
)
SELECT doc_id, item_ids IS NOT NULL AS contaminated, coalesce(item_ids, []) AS item_ids,
       coalesce(containment, 0) AS containment
FROM documents LEFT JOIN found USING (doc_id)
