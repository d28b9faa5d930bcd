SELECT doc_id,
       row_number() OVER (PARTITION BY doc_id ORDER BY page_no, table_no, row_no)::INT AS row_pos,
       list_resize(written, max(len(written)) OVER (PARTITION BY doc_id)) AS cells,
       len(written)::INT AS source_width
FROM (SELECT DISTINCT doc_id, page_no, table_no, row_no, coalesce(cells, []) AS written FROM raw_rows)
