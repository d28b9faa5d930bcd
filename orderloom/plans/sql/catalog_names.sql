SELECT catalog_id, name, min(catalog_pos) AS catalog_pos, first(product_id ORDER BY catalog_pos) AS product_id,
       count(*) AS row_count, count(DISTINCT product_id) AS id_count
FROM catalog_rows
WHERE name IS NOT NULL
GROUP BY catalog_id, name
