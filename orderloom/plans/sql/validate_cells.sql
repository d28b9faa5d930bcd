SELECT DISTINCT doc_id, row_pos, sub_pos,
       regexp_full_match(line_no, '\p{Nd}{1,4}') IS NOT false AS line_no_ok,
       regexp_matches(code, '\p{L}') IS NOT false AS code_ok,
       regexp_matches(name, '[\x{4E00}-\x{9FFF}]') IS NOT false AS name_ok,
       regexp_full_match(regexp_replace(quantity, '\.', ''), '\p{Nd}+') IS NOT false AS quantity_ok,
       (length(unit) <= 4) IS NOT false AS unit_ok,
       regexp_full_match(regexp_replace(unit_price, '\.', ''), '\p{Nd}+') IS NOT false AS unit_price_ok,
       regexp_full_match(regexp_replace(price, '\.', ''), '\p{Nd}+') IS NOT false AS price_ok
FROM raw_lines
