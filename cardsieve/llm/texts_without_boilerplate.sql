WITH lines AS (
    SELECT *, trim(line, E' \t\n\r\f' || chr(11)) AS bare
    FROM (
        SELECT page, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
        FROM (SELECT text AS page, source, string_split(text, chr(10)) AS parts FROM documents GROUP BY ALL)
    )
), pages AS (
    SELECT DISTINCT source, list(bare ORDER BY position) AS content FROM lines WHERE bare <> '' GROUP BY source, page
), boilerplate AS (
    SELECT source, bare, true AS is_dropped
    FROM (
        SELECT source, unnest(list_distinct(content)) AS bare, count(*) OVER (PARTITION BY source) AS total FROM pages
    )
    GROUP BY source, bare, total
    HAVING count(*) >= 3 AND count(*) / total > 0.01
), cleaned AS (
    SELECT page, lines.source, count(*) AS n_lines, count(is_dropped) AS n_dropped_lines,
        coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (is_dropped IS NULL), '') AS remainder
    FROM lines
    LEFT JOIN boilerplate ON lines.source IS NOT DISTINCT FROM boilerplate.source AND lines.bare = boilerplate.bare
    WHERE page <> ''
    GROUP BY ALL
)
SELECT doc_id, coalesce(remainder, text) AS text, coalesce(n_lines, 0) AS n_lines,
    coalesce(n_dropped_lines, 0) AS n_dropped_lines
FROM documents LEFT JOIN cleaned ON text = page AND documents.source IS NOT DISTINCT FROM cleaned.source
