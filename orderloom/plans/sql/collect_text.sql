SELECT doc_id, coalesce(list(raw ORDER BY line_pos) FILTER (raw IS NOT NULL), []) AS fragments,
       count(raw)::INT AS fragment_count
FROM (SELECT DISTINCT * FROM text_lines)
GROUP BY doc_id
