-- A chunk is a word with the white space before it.
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[ \t-\r]*[^ \t-\r]+') AS chunks FROM documents
), chunks AS (
    SELECT doc_id, len(chunks) AS n_words, generate_subscripts(chunks, 1) AS place,
           unnest(chunks) AS chunk
    FROM split
), words AS (
    SELECT *, regexp_extract(chunk, '^[ \t-\r]*') AS gap,
           regexp_extract(chunk, '[^ \t-\r]+') AS word,
           sum(length(chunk)) OVER (PARTITION BY doc_id ORDER BY place) AS stop
    FROM chunks
), windows AS (
    SELECT *, place + 49 <= n_words AS is_whole, string_agg(word, ' ') OVER next_fifty AS passage
    FROM words
    WINDOW next_fifty AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 49 FOLLOWING
    )
), ranked AS (
    SELECT * EXCLUDE (passage), is_whole AND count(*) OVER (PARTITION BY passage) > 1 AS recurs,
           is_whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_later
    FROM windows
), marked AS (
    SELECT *, bool_or(recurs) OVER last_fifty AS is_repeated,
           bool_or(is_later) OVER last_fifty AS goes
    FROM ranked
    WINDOW last_fifty AS (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING)
), runs AS (
    SELECT *, count(*) FILTER (NOT goes) OVER so_far AS run,
           CASE WHEN NOT goes THEN chunk WHEN lag(goes) OVER so_far THEN '' ELSE gap END AS rest
    FROM marked
    WINDOW so_far AS (PARTITION BY doc_id ORDER BY place)
), stretches AS (
    SELECT doc_id, {'start': min(stop - length(word))::INT, 'end': max(stop)::INT} AS stretch
    FROM runs
    WHERE goes
    GROUP BY doc_id, run
), cuts AS (
    SELECT doc_id, list(stretch ORDER BY stretch) AS removed FROM stretches GROUP BY doc_id
), remains AS (
    SELECT doc_id, count(*) FILTER (is_repeated) AS n_repeated_words,
           count(*) FILTER (goes) AS n_removed_words, string_agg(rest, '' ORDER BY place) AS remaining
    FROM runs
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_repeated_words, 0) AS n_repeated_words,
       coalesce(n_removed_words, 0) AS n_removed_words, coalesce(removed, []) AS removed,
       coalesce(remaining, '') || regexp_extract(text, '[ \t-\r]*$') AS text
FROM documents LEFT JOIN remains USING (doc_id) LEFT JOIN cuts USING (doc_id)
