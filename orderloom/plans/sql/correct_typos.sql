WITH letters AS (
    SELECT doc_id, line_pos, unnest(string_split(raw, '')) AS letter,
           generate_subscripts(string_split(raw, ''), 1) AS place
    FROM (SELECT DISTINCT * FROM text_lines)
    UNION ALL SELECT DISTINCT doc_id, line_pos, NULL, 0 FROM text_lines
)
SELECT doc_id, line_pos, string_agg(coalesce(standard, letter), '' ORDER BY place) AS corrected,
       count(standard)::INT AS replaced
FROM letters LEFT JOIN text_variants ON kind = 'typo' AND variant = letter
GROUP BY ALL
