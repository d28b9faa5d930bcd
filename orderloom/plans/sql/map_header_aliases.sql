WITH titles AS (
    SELECT DISTINCT doc_id, unnest(title) AS printed, generate_subscripts(title, 1) AS place FROM body_rows
), leftmost AS (
    SELECT doc_id, standard, min(place) AS place
    FROM titles JOIN text_variants
      ON kind = 'title' AND variant = lower(regexp_replace(printed, '^[{space}]+|[{space}]+$', '', 'g'))
    WHERE standard IN ('項次', '品號', '品名', '數量', '單位', '單價', '小計')
    GROUP BY ALL
), layouts AS (
    SELECT doc_id, map(list(standard), list(place)) AS places, count(*) AS mapped FROM leftmost GROUP BY doc_id
)
SELECT doc_id, row_pos, cells[places['項次']] AS line_no, cells[places['品號']] AS code, cells[places['品名']] AS name,
       cells[places['數量']] AS quantity, cells[places['單位']] AS unit, cells[places['單價']] AS unit_price,
       cells[places['小計']] AS price, coalesce(mapped, 0)::INT AS mapped_columns
FROM body_rows LEFT JOIN layouts USING (doc_id)
WHERE cells IS DISTINCT FROM title
