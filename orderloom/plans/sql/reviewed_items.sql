-- The routed items with the state, product and quantity that hold after review.
SELECT * FROM (SELECT * EXCLUDE (product_id, quantity) FROM routed_items)
JOIN apply_review_decisions USING (doc_id, idx)
