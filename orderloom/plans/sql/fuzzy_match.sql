SELECT doc_id, row_pos, sub_pos, original_input, matched_name, product_id, match_score, needs_review FROM routed_items
