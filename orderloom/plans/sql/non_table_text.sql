SELECT doc_id, page_no, max(text_pos)::INT AS text_pos, fragment
FROM (
    SELECT doc_id, page_no, tables[1].texts AS inside, unnest(texts) AS fragment,
           generate_subscripts(texts, 1) AS text_pos
    FROM ocr_pages
)
WHERE fragment IS NOT NULL AND NOT coalesce(list_contains(inside, fragment), false)
GROUP BY doc_id, page_no, fragment
