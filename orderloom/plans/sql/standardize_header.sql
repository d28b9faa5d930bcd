SELECT doc_id, row_pos, cells[1] AS line_no, cells[2] AS code, cells[3] AS name, cells[4] AS quantity,
       cells[5] AS unit, cells[6] AS unit_price, cells[7] AS price,
       CASE WHEN len(cells) <> 7 THEN 'wrong_width'
            WHEN cells IS NOT DISTINCT FROM title
              OR cells IS NOT DISTINCT FROM ['項次', '品號', '品名', '數量', '單位', '單價', '小計'] THEN 'repeated_title'
       END AS reason
FROM body_rows
