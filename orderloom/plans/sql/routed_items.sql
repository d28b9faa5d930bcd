-- Each line typed, matched and routed. Going through text makes "amount" the decimal that was written.
SELECT typed.*, line.catalog_id, saved_at, typed.price::VARCHAR::DECIMAL(28, 15) AS amount,
       line.name AS original_input, candidate AS matched_name, product_id,
       printf('%.2f', score / 100)::DOUBLE AS match_score, score < 80 AS needs_review,
       if(match_score <= 0.6, 'review', 'matched') AS route
FROM type_lines AS typed
JOIN (SELECT DISTINCT * FROM raw_lines) AS line USING (doc_id, row_pos, sub_pos)
JOIN ranked_candidates AS best
  ON best.catalog_id IS NOT DISTINCT FROM line.catalog_id AND best.name IS NOT DISTINCT FROM line.name
WHERE candidate_rank = 1
