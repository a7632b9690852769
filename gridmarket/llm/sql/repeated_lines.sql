WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents WHERE text <> ''
), lines AS (
    SELECT doc_id, generate_subscripts(lines, 1) - 1 AS place, unnest(lines) AS line FROM split
), windows AS (
    SELECT *, list(trim(replace(line, chr(13), ''), ' ')) OVER next_three AS three
    FROM lines
    WINDOW next_three AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 2 FOLLOWING
    )
), ranked AS (
    SELECT *, len(three) = 3 AND list_max(three) <> ''
              AND row_number() OVER (PARTITION BY three ORDER BY doc_id, place) > 1 AS is_later
    FROM windows
), marked AS (
    SELECT doc_id, place, line,
           bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS goes
    FROM ranked
), gone AS (
    SELECT doc_id, place, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run
    FROM marked
    WHERE goes
), stretches AS (
    SELECT doc_id, {'start': min(place)::INT, 'end': max(place)::INT + 1} AS stretch
    FROM gone
    GROUP BY doc_id, run
), cuts AS (
    SELECT doc_id, list(stretch ORDER BY stretch) AS removed FROM stretches GROUP BY doc_id
), remains AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS remaining
    FROM marked
    GROUP BY doc_id
)
SELECT doc_id, coalesce(remaining, text) AS text, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_removed_lines, 0) AS n_removed_lines, coalesce(removed, []) AS removed
FROM documents LEFT JOIN remains USING (doc_id) LEFT JOIN cuts USING (doc_id)
