SELECT doc_id, row_pos, sub_pos, generate_subscripts(codes, 1)::INT AS code_pos, unnest(codes) AS product_code
FROM (SELECT DISTINCT doc_id, row_pos, sub_pos, regexp_extract_all(code, '[A-Z][0-9]{6}') AS codes FROM raw_lines)
