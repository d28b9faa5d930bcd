-- Each pass works out the first innermost pair of parentheses and writes its value in their place,
-- with "n" for a minus that belongs to a number.
WITH RECURSIVE counted AS (
    SELECT cell, count(*) AS uses,
           translate(regexp_replace(replace(cell, ',', ''), '^[{space}]+|[{space}]+$', '', 'g'), '×xX＋－（）', '***+-()')
               AS bare
    FROM (SELECT unnest([quantity, unit_price, price]) AS cell FROM (SELECT DISTINCT * FROM raw_lines))
    WHERE cell IS NOT NULL
    GROUP BY cell
), passes(cell, remaining, value) AS (
    SELECT cell, '(' || translate(bare, '０１２３４５６７８９ ', '0123456789') || ')', NULL::DOUBLE
    FROM counted
    WHERE length(bare) <= 200 AND (
        regexp_full_match(bare, '[0-9０-９]+')
        OR regexp_full_match('*' || bare, '([-+*/][-+( ]*([0-9]+\.?[0-9]*|\.[0-9]+)[ )]*)+'))
    UNION ALL
    SELECT cell, regexp_replace(remaining, '\([^()]*\)', translate(result::VARCHAR, '-+', 'n')), result
    FROM (
        SELECT cell, remaining,
               regexp_extract(remaining, '\(([^()]*)\)', 1) AS flat,
               [regexp_extract_all('*' || term, '[*/][^*/]+')
                FOR term IN regexp_extract_all(flat, '[-+]*[^-+*/]+([*/][-+]*[^-+*/]+)*')] AS terms,
               [[{'divides': factor[1] = '/',
                  'number': replace(ltrim(factor, '*/+-'), 'n', '-')::DOUBLE
                            * pow(-1, len(regexp_extract_all(factor, '-')))}
                 FOR factor IN term] FOR term IN terms] AS factors,
               list_reduce([list_reduce(term, lambda a, b: {
                   'divides': false, 'number': if(b.divides, a.number / nullif(b.number, 0), a.number * b.number)
               }).number FOR term IN factors], lambda a, b: a + b) AS result
        FROM passes
        WHERE regexp_matches(remaining, '^\([^()]*(\)$|\(.*\))')
    )
)
SELECT cell, value, uses
FROM counted LEFT JOIN (SELECT * FROM passes WHERE NOT regexp_matches(remaining, '[()]')) USING (cell)
