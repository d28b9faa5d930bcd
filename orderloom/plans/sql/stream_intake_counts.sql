SELECT (received_at AT TIME ZONE 'UTC')::DATE AS upload_day,
       hour(received_at AT TIME ZONE 'UTC')::INT AS upload_hour,
       coalesce(mode, reason) AS outcome,
       count(*) AS doc_count,
       coalesce(sum(octet_length(content)), 0)::BIGINT AS total_bytes
FROM (SELECT DISTINCT * FROM uploads) JOIN upload_intake USING (doc_id)
GROUP BY ALL
