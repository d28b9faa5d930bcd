SELECT *, (row_number() OVER (PARTITION BY doc_id ORDER BY row_pos, sub_pos) - 1)::INT AS idx
FROM (SELECT DISTINCT doc_id, row_pos, sub_pos FROM raw_lines)
