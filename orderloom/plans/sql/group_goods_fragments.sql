WITH fragments AS (
    SELECT doc_id, line_pos, regexp_replace(corrected, '^[{space}]+|[{space}]+$', '', 'g') AS fragment
    FROM correct_typos
    WHERE fragment <> ''
), marked AS (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY line_pos) > 1
              AND NOT regexp_matches(fragment, '^[0-9]')
              AND fragment NOT IN (SELECT variant FROM text_variants WHERE kind = 'unit') AS starts_another
    FROM fragments
), numbered AS (
    SELECT *, sum(starts_another::INT) OVER (PARTITION BY doc_id ORDER BY line_pos)::INT AS idx FROM marked
)
SELECT doc_id, idx, min(line_pos) AS first_pos, string_agg(fragment, ' ' ORDER BY line_pos) AS item_text
FROM numbered
GROUP BY ALL
