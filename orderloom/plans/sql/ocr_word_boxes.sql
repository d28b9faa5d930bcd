WITH pages AS (
    SELECT DISTINCT doc_id, page_no,
           flatten([paragraph.words FOR paragraph IN flatten([block.paragraphs FOR block IN blocks])]) AS words
    FROM ocr_layout
), entries AS (
    SELECT doc_id, page_no, generate_subscripts(words, 1)::INT AS word_pos, unnest(words) AS entry FROM pages
)
SELECT doc_id, page_no, word_pos, coalesce(array_to_string(entry.symbols, ''), '') AS word,
       if(len(entry.box) >= 3, coalesce(entry.box[1].x, 0), NULL) AS x0,
       if(len(entry.box) >= 3, coalesce(entry.box[1].y, 0), NULL) AS y0,
       if(len(entry.box) >= 3, coalesce(entry.box[3].x, 0), NULL) AS x2,
       if(len(entry.box) >= 3, coalesce(entry.box[3].y, 0), NULL) AS y2,
       floor(x0 / 2 + x2 / 2)::INT AS center_x,
       floor(y0 / 2 + y2 / 2)::INT AS center_y
FROM entries
