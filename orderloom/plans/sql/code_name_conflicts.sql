SELECT doc_id, idx, code, product_name AS code_name, original_input, matched_name, item.product_id, match_score
FROM routed_items AS item
JOIN product_names AS printed ON printed.catalog_id = item.catalog_id AND printed.product_id = code
WHERE route = 'matched' AND code IS DISTINCT FROM item.product_id
