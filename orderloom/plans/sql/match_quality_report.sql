SELECT catalog_id, count(*) AS line_count,
       count(*) FILTER (original_input <> '' AND original_input = matched_name) AS exact_lines,
       count(*) FILTER (match_score <= 0.6) AS review_lines,
       count(*) FILTER (match_score > 0.6 AND needs_review) AS doubtful_accepted,
       count(*) FILTER (match_score > 0.6 AND product_id IS NULL) AS accepted_without_id,
       sum(round(match_score * 100)) / (100 * count(*)) AS mean_score
FROM routed_items
GROUP BY catalog_id
