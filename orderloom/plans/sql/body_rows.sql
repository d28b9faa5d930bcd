-- The rows that are not blank, under the first such row of their document.
SELECT doc_id, row_pos, cells, first_value(cells) OVER in_order AS title
FROM concat_tables
WHERE list_count(cells) > 0
WINDOW in_order AS (PARTITION BY doc_id ORDER BY row_pos)
QUALIFY row_number() OVER in_order > 1
