SELECT doc_id, idx,
       CASE WHEN verdict = 'drop' THEN 'dropped'
            WHEN verdict = 'assign' THEN if(decision.product_id = item.product_id, 'confirmed', 'corrected')
            ELSE if(route = 'review', 'open', 'auto') END AS state,
       CASE WHEN verdict = 'assign' THEN decision.product_id WHEN state = 'auto' THEN item.product_id END AS product_id,
       coalesce(if(verdict = 'assign', decision.quantity, NULL), item.quantity) AS quantity,
       decision_id
FROM routed_items AS item LEFT JOIN stream_review_decisions AS decision USING (doc_id, idx)
