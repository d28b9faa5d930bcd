SELECT doc_id, nullif(product_id, '') AS product_id, nullif(matched_name, '') AS matched_name,
       nullif(original_input, '') AS original_input, quantity, match_score, idx
FROM routed_items
WHERE route = 'matched'
