SELECT DISTINCT original_input, matched_name, coalesce(ratio, 0) AS ratio, coalesce(partial_ratio, 0) AS partial_ratio,
       coalesce(token_ratio, 0) AS token_ratio, coalesce(partial_token_ratio, 0) AS partial_token_ratio
FROM routed_items LEFT JOIN name_similarity ON a = original_input AND b = matched_name
WHERE original_input IS NOT NULL AND matched_name IS NOT NULL
