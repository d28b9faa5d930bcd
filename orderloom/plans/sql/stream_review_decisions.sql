SELECT doc_id, idx, decision_id, verdict, product_id, quantity,
       count(*) OVER (PARTITION BY doc_id, idx) AS decision_count
FROM (SELECT DISTINCT * FROM review_decisions)
WHERE verdict = 'drop' OR (verdict = 'assign' AND product_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY doc_id, idx ORDER BY decided_at DESC, decision_id DESC) = 1
