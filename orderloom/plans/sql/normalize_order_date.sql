WITH days AS (
    SELECT doc_id, order_date AS date_text, split_part(order_date, ' ', 1) AS written,
           try_strptime(written, ['%Y-%m-%d', '%Y/%m/%d', '%Y.%m.%d', '%Y年%m月%d日', '%Y%m%d'])::DATE AS parsed
    FROM normalize_header
)
SELECT doc_id, date_text,
       CASE WHEN regexp_full_match(written, '\d{8}|\d{4}\D\d\d?\D\d\d?日?') AND year(parsed) >= 1900 THEN parsed END
           AS order_date
FROM days
