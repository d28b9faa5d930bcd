SELECT doc_id, sum(amount)::VARCHAR::DOUBLE AS prices, customer_name, order_date, status,
       list(struct_pack(product_id, matched_name, original_input, quantity, match_score) ORDER BY idx) AS items
FROM routed_items LEFT JOIN normalize_header USING (doc_id)
GROUP BY ALL
