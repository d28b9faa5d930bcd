SELECT doc_id, row_pos, sub_pos,
       len([ok FOR ok IN [
           regexp_full_match(line_no, '\p{Nd}{1,4}'),
           regexp_matches(code, '\p{L}'),
           regexp_matches(name, '[\x{4E00}-\x{9FFF}]'),
           regexp_full_match(regexp_replace(quantity, '\.', ''), '\p{Nd}+'),
           length(unit) <= 4,
           regexp_full_match(regexp_replace(unit_price, '\.', ''), '\p{Nd}+'),
           regexp_full_match(regexp_replace(price, '\.', ''), '\p{Nd}+')
       ] IF NOT ok])::INT AS failed_rules,
       (7 - len([cell FOR cell IN cells IF regexp_matches(cell, '[^{space}]')]))::INT AS blank_cells,
       CASE WHEN failed_rules > 0 THEN 'misaligned' WHEN list_count(cells) < 7 THEN 'missing' ELSE 'valid' END
           AS row_class
FROM (SELECT *, [line_no, code, name, quantity, unit, unit_price, price] AS cells FROM unfold_rows)
