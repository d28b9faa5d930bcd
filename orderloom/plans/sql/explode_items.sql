SELECT doc_id, if(route = 'review', 'low_score_items', 'matched_items') AS list_name,
       (row_number() OVER (PARTITION BY doc_id, route ORDER BY idx) - 1)::INT AS list_pos,
       idx, customer_name, product_id, matched_name, original_input, quantity, match_score
FROM routed_items LEFT JOIN normalize_header USING (doc_id)
