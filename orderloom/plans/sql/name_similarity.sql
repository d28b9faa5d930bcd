-- The measures and the score of each ordered name (a) and each name of its catalog (b) that share a
-- character. The shorter of two names may have up to 126 characters, one bit of a HUGEINT for each.
WITH pairs AS (
    SELECT DISTINCT asked.name AS a, listed.name AS b
    FROM (SELECT DISTINCT catalog_id, name FROM raw_lines) AS asked JOIN catalog_names AS listed USING (catalog_id)
    WHERE a <> '' AND b <> '' AND (translate(a, b, '') <> a OR regexp_matches(a, '[{space}]'))
), words AS (
    SELECT a, b,
           list_sort(regexp_extract_all(a, '[^{space}]+')) AS in_a,
           list_sort(regexp_extract_all(b, '[^{space}]+')) AS in_b,
           list_sort(list_intersect(in_a, in_b)) AS shared,
           shared || list_sort(list_distinct([word FOR word IN in_a IF word NOT IN shared])) AS with_a,
           shared || list_sort(list_distinct([word FOR word IN in_b IF word NOT IN shared])) AS with_b
    FROM pairs
), compared AS (
    SELECT a, b, measure, array_to_string(x, ' ') AS x, array_to_string(y, ' ') AS y
    FROM words, LATERAL (VALUES
        ('ratio', [a], [b]), ('partial', [a], [b]),
        ('token', in_a, in_b), ('token', with_a, with_b), ('token', shared, with_a), ('token', shared, with_b),
        ('partial_token', in_a, in_b), ('partial_token', with_a, with_b), ('partial_token', shared, shared)
    ) AS sides(measure, x, y)
), shorter_first AS (
    SELECT * FROM (SELECT * FROM compared UNION SELECT a, b, measure, y, x FROM compared)
    WHERE length(x) BETWEEN 1 AND length(y)
), stretches AS (
    SELECT a, b, measure, x, unnest(if(
        measure LIKE 'partial%',
        [y[greatest(ending - length(x) + 1, 1):ending] FOR ending IN range(1, length(x) + length(y))],
        [y])) AS stretch
    FROM shorter_first
), common AS (
    SELECT x, stretch, length(x) - bit_count(list_reduce(
        [(1::HUGEINT << length(x)) - 1] || [
            list_sum([if(x[place + 1] = letter, 1::HUGEINT << place, 0) FOR place IN range(length(x))])
            FOR letter IN string_split(stretch, '') IF contains(x, letter)],
        lambda free, hits: ((free + (free & hits)) | (free - (free & hits))) & ((1::HUGEINT << length(x)) - 1)
    )) AS letters
    FROM (SELECT DISTINCT x, stretch FROM stretches)
), shares AS (
    SELECT a, b, measure, letters, length(x) + length(stretch) AS total,
           greatest(length(a), length(b)) / least(length(a), length(b)) AS k
    FROM stretches JOIN common USING (x, stretch)
)
SELECT a, b,
       max(if(measure = 'ratio', 200 * letters / total, 0)) AS ratio,
       max(if(measure = 'partial', 200 * letters / total, 0)) AS partial_ratio,
       max(if(measure = 'token', 200 * letters / total, 0)) AS token_ratio,
       max(if(measure = 'partial_token', 200 * letters / total, 0)) AS partial_token_ratio,
       max(CASE WHEN measure = 'ratio' THEN 200
                WHEN k < 1.5 THEN if(measure = 'token', 190, 0)
                WHEN measure = 'partial' THEN if(k <= 8, 180, 120)
                WHEN measure = 'partial_token' THEN if(k <= 8, 171, 114) END * letters / total) AS score
FROM shares
GROUP BY a, b
