SELECT doc_id, header.status AS header_status, matched_count = 0 AS unmatched,
       if(unmatched, 'pending', header.status) AS status
FROM order_totals LEFT JOIN normalize_header AS header USING (doc_id)
