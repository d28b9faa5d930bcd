SELECT doc_id, field, field_value, page_no
FROM split_key_value
QUALIFY row_number() OVER (PARTITION BY doc_id, field ORDER BY page_no DESC, text_pos DESC) = 1
