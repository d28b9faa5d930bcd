WITH cells AS (
    SELECT unnest([line_no, code, name, quantity, unit, unit_price, price]) AS cell
    FROM (SELECT DISTINCT * FROM raw_lines)
), counted AS (
    SELECT cell, count(*) AS uses,
           translate(regexp_replace(replace(cell, ',', ''), '^[{space}]+|[{space}]+$', '', 'g'),
                     '０１２３４５６７８９', '0123456789') AS bare
    FROM cells
    WHERE cell IS NOT NULL
    GROUP BY cell
)
SELECT cell,
       CASE WHEN lower(bare) IN ('', 'nan') THEN 'empty'
            WHEN regexp_full_match(bare, '[+-]?[0-9]+') THEN 'int'
            WHEN regexp_full_match(bare, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)') THEN 'float'
            ELSE 'text' END AS kind,
       CASE kind WHEN 'empty' THEN 0 WHEN 'text' THEN NULL ELSE try_cast(bare AS DOUBLE) END AS number,
       uses
FROM counted
