SELECT catalog_id, count(*) FILTER (state = 'open') AS open_items, count(*) FILTER (state <> 'open') AS decided_items,
       (min(saved_at) FILTER (state = 'open') AT TIME ZONE 'UTC')::DATE AS oldest_open_day,
       median(epoch_us(decided_at) - epoch_us(saved_at)) / 3600e6 AS median_hours
FROM reviewed_items LEFT JOIN (SELECT DISTINCT decision_id, decided_at FROM review_decisions) USING (decision_id)
WHERE route = 'review'
GROUP BY catalog_id
