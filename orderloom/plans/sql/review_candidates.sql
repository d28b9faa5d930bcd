SELECT catalog_id, name, candidate_rank, candidate, product_id, score
FROM ranked_candidates
WHERE score > 0 AND candidate_rank <= 3
QUALIFY max(score) OVER (PARTITION BY catalog_id, name) < 80
