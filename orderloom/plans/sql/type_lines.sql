WITH cells AS (
    SELECT cell, value, number, value IS NULL AND kind <> 'empty' AS unreadable
    FROM eval_quantities JOIN coerce_cells USING (cell)
)
SELECT doc_id, row_pos, sub_pos, idx, line_no, code, name, coalesce(q.value, 0) AS quantity, unit,
       u.number AS unit_price, coalesce(p.value, 0) AS price, (q.unreadable OR p.unreadable) IS true AS parse_failed
FROM (SELECT DISTINCT * FROM raw_lines) AS line
JOIN index_items USING (doc_id, row_pos, sub_pos)
LEFT JOIN cells AS q ON q.cell = line.quantity
LEFT JOIN cells AS u ON u.cell = line.unit_price
LEFT JOIN cells AS p ON p.cell = line.price
