WITH amounts AS (
    SELECT doc_id, coalesce(p.value, 0) AS amount, abs(p.value - q.value * u.value) AS difference
    FROM (SELECT DISTINCT * FROM raw_lines)
    LEFT JOIN eval_quantities AS q ON q.cell = quantity
    LEFT JOIN eval_quantities AS u ON u.cell = unit_price
    LEFT JOIN eval_quantities AS p ON p.cell = price
)
SELECT doc_id, count(difference) AS checked_lines, count(*) FILTER (difference > 0.01) AS mismatch_lines,
       sum(difference::VARCHAR::DECIMAL(28, 15)) FILTER (difference > 0.01)::VARCHAR::DOUBLE AS gap,
       sum(amount::VARCHAR::DECIMAL(28, 15))::VARCHAR::DOUBLE AS prices
FROM amounts
GROUP BY doc_id
HAVING mismatch_lines > 0
