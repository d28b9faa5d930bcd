WITH headers AS (
    SELECT doc_id,
           map(list(field), list(nullif(regexp_replace(field_value, '^[{space}]+|[{space}]+$', '', 'g'), ''))) AS fields
    FROM write_stage_with_header
    GROUP BY doc_id
)
SELECT doc_id,
       coalesce(fields['請款對象'], fields['客戶名稱'], fields['收件者']) AS customer_name,
       coalesce(fields['訂單日期'], fields['下單日期']) AS order_date,
       CASE WHEN coalesce(fields['狀態'], fields['訂單狀態']) IN ('已完成', '處理中', '已結清') THEN 'completed'
            WHEN coalesce(fields['狀態'], fields['訂單狀態']) IN ('進行中', '待處理', '未結清') THEN 'pending' END AS status
FROM (SELECT DISTINCT doc_id FROM raw_headers) LEFT JOIN headers USING (doc_id)
