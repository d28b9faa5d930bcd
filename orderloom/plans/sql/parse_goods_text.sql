WITH parsed AS (
    SELECT doc_id, idx,
           regexp_extract(item_text, '(?s)^([A-Z][0-9]{6})?((?:\([^)]*\)|[^0-9])*)([0-9.,×xX*/+＋－-]*)(.*)',
                          ['code', 'name', 'quantity', 'rest']) AS item,
           regexp_extract_all(item['rest'], '[^{space}]+') AS others,
           if(regexp_matches(others[1], '^[0-9]'), [NULL] || others, others) AS tail
    FROM group_goods_fragments
)
SELECT doc_id, idx, nullif(item.code, '') AS code,
       nullif(regexp_replace(item.name, '^[{space}]+|[{space}]+$', '', 'g'), '') AS name,
       nullif(item.quantity, '') AS quantity, tail[1] AS unit, tail[2] AS unit_price, tail[3] AS price
FROM parsed
