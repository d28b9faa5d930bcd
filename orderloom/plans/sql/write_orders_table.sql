SELECT doc_id, customer_name, order_date, status, sum(amount)::VARCHAR::DOUBLE AS prices, count(*) AS item_count,
       if(min(saved_at) < TIMESTAMPTZ '2025-04-15 00:00:00+00', 1, 2) AS first_load,
       if(max(saved_at) < TIMESTAMPTZ '2025-04-15 00:00:00+00', 1, 2) AS last_load
FROM routed_items LEFT JOIN normalize_header USING (doc_id)
GROUP BY ALL
