SELECT threshold_pct::INT AS threshold_pct,
       count(*) FILTER (hundredths <= threshold_pct) AS review_items,
       count(DISTINCT doc_id) FILTER (hundredths <= threshold_pct) AS review_orders,
       count(*) FILTER (hundredths > threshold_pct AND state IN ('corrected', 'dropped')) AS wrong_accepted,
       count(*) FILTER (hundredths <= threshold_pct AND state = 'confirmed') AS right_reviewed
FROM generate_series(0, 100, 5) AS thresholds(threshold_pct)
LEFT JOIN (SELECT doc_id, state, round(match_score * 100) AS hundredths FROM reviewed_items) ON true
GROUP BY ALL
