SELECT catalog_id, product_id, coalesce(standard, unit) AS unit, date_trunc('week', order_date)::DATE AS week_start,
       sum(quantity::VARCHAR::DECIMAL(28, 15))::VARCHAR::DOUBLE AS quantity,
       sum(amount)::VARCHAR::DOUBLE AS amount,
       count(DISTINCT doc_id) AS order_count
FROM reviewed_items
LEFT JOIN normalize_order_date USING (doc_id)
LEFT JOIN text_variants ON kind = 'unit' AND variant = unit
WHERE product_id IS NOT NULL
GROUP BY ALL
