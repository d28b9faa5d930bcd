WITH cut AS (
    SELECT *, regexp_extract_all(coalesce(code, ''), '[A-Z][0-9]{6}') AS codes,
           [regexp_extract_all(coalesce(cell, ''), '[^{space}]+')
            FOR cell IN [name, quantity, unit, unit_price, price, line_no]] AS parts,
           [len(part) FOR part IN parts] AS sizes,
           greatest(len(codes), list_max(sizes[2:6])) > 1 AS is_multi,
           if(is_multi, greatest(1, len(codes), list_max(sizes[1:5])), 1) AS products
    FROM standardize_header
    WHERE reason IS NULL
)
SELECT doc_id, row_pos, i::INT AS sub_pos,
       if(products > 1, line_no || '-' || i, line_no) AS line_no,
       if(is_multi, coalesce(codes[i], ''), code) AS code,
       if(is_multi, coalesce(parts[1][i], ''), name) AS name,
       if(is_multi, coalesce(parts[2][i], ''), quantity) AS quantity,
       if(is_multi, coalesce(parts[3][i], ''), unit) AS unit,
       if(is_multi, coalesce(parts[4][i], ''), unit_price) AS unit_price,
       if(is_multi, coalesce(parts[5][i], ''), price) AS price,
       is_multi
FROM (SELECT *, unnest(generate_series(1, products)) AS i FROM cut)
