WITH compared AS (
    SELECT name, product_name,
           [place FOR place IN generate_series(1, length(name)) IF name[place] <> product_name[place]] AS places
    FROM reviewed_items JOIN product_names USING (catalog_id, product_id)
    WHERE state IN ('confirmed', 'corrected') AND length(name) = length(product_name)
), counted AS (
    SELECT name[places[1]] AS seen, product_name[places[1]] AS meant, count(*) AS item_count
    FROM compared
    WHERE len(places) = 1
    GROUP BY ALL
)
SELECT *, item_count / sum(item_count) OVER (PARTITION BY seen) AS share,
       meant IN (SELECT standard FROM text_variants WHERE kind IN ('typo', 'script') AND variant = seen) AS known
FROM counted
QUALIFY item_count >= 2
