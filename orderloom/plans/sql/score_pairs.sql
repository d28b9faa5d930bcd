SELECT catalog_id, name, candidate, score FROM ranked_candidates WHERE score > 60
