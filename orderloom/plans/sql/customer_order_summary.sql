WITH amounts AS (
    SELECT doc_id, sum(amount) AS total, count(*) FILTER (route = 'review') AS to_review
    FROM routed_items
    GROUP BY doc_id
)
SELECT customer_name, date_trunc('month', day.order_date)::DATE AS month_start, count(*) AS order_count,
       sum(total)::VARCHAR::DOUBLE AS amount,
       count(*) FILTER (settled.status = 'pending') AS pending_orders,
       sum(if(settled.status = 'pending', total, 0))::VARCHAR::DOUBLE AS pending_amount,
       sum(to_review)::BIGINT AS review_items
FROM amounts
JOIN pending_if_unmatched AS settled USING (doc_id)
LEFT JOIN normalize_header USING (doc_id)
LEFT JOIN normalize_order_date AS day USING (doc_id)
GROUP BY ALL
