WITH gaps AS (
    SELECT *, center_y - lag(center_y) OVER (PARTITION BY doc_id, page_no ORDER BY center_y) AS gap
    FROM ocr_word_boxes
    WHERE word <> '' AND center_y IS NOT NULL
), placed AS (
    SELECT *, sum(if(gap <= 15, 0, 1)) OVER (PARTITION BY doc_id, page_no ORDER BY center_y)::INT AS line_pos FROM gaps
)
SELECT doc_id, page_no, line_pos, string_agg(word, ' ' ORDER BY center_x, word_pos) AS raw, count(*)::INT AS word_count
FROM placed
GROUP BY ALL
