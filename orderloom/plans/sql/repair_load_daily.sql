WITH events AS (
    SELECT DISTINCT doc_id, 'document' AS event FROM raw_rows
    UNION ALL SELECT doc_id, row_class FROM triage_rows
    UNION ALL SELECT doc_id, 'rejected' FROM standardize_header WHERE reason IS NOT NULL
)
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS upload_day,
       count(*) FILTER (event = 'document') AS doc_count,
       count(*) FILTER (event = 'valid') AS valid_rows,
       count(*) FILTER (event = 'misaligned') AS misaligned_rows,
       count(*) FILTER (event = 'missing') AS missing_rows,
       count(*) FILTER (event = 'rejected') AS rejected_rows,
       count(*) FILTER (event IN ('document', 'misaligned', 'missing')) AS model_calls
FROM events LEFT JOIN (SELECT DISTINCT doc_id, received_at FROM uploads) USING (doc_id)
GROUP BY ALL
