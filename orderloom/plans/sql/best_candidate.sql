SELECT catalog_id, name, candidate AS matched_name, catalog_pos, score
FROM ranked_candidates
WHERE candidate_rank = 1 AND catalog_id IS NOT NULL AND name IS NOT NULL
