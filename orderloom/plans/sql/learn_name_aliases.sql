SELECT catalog_id, name, product_id, count(*) AS votes,
       sum(count(*)) OVER (PARTITION BY catalog_id, name)::BIGINT AS total_votes
FROM reviewed_items
WHERE state IN ('confirmed', 'corrected') AND needs_review AND catalog_id IS NOT NULL AND name IS NOT NULL
GROUP BY catalog_id, name, product_id
QUALIFY votes >= 2 AND votes > total_votes / 2
