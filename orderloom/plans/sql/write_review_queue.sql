SELECT doc_id, idx, customer_name, original_input, matched_name, quantity, match_score,
       concat_ws(' ', printf('Order %d, item %d needs review.', doc_id, idx),
                 'Ordered: ' || original_input || '.',
                 'Closest product: ' || matched_name || printf(' (score %.2f).', match_score)) AS message
FROM routed_items LEFT JOIN normalize_header USING (doc_id)
WHERE route = 'review'
