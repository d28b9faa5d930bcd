SELECT doc_id, idx, catalog_id, original_input, matched_name, product_id, quantity, match_score, route FROM routed_items
