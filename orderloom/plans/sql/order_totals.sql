SELECT doc_id, sum(amount)::VARCHAR::DOUBLE AS prices, count(*) AS line_count,
       count(*) FILTER (route = 'matched') AS matched_count,
       count(*) FILTER (route = 'review') AS review_count,
       count(*) FILTER (needs_review) AS flagged_count
FROM routed_items
GROUP BY doc_id
