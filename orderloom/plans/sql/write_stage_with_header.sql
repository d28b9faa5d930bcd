SELECT doc_id, entry.field, entry.field_value, save_no
FROM (SELECT doc_id, save_no, unnest(header) AS entry, generate_subscripts(header, 1) AS place FROM raw_headers)
WHERE entry.field IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY doc_id, entry.field ORDER BY save_no DESC, place DESC) = 1
