-- Each catalog's product ids, with the first name given for them.
SELECT catalog_id, product_id, first(name ORDER BY name IS NULL, catalog_pos) AS product_name
FROM catalog_rows
GROUP BY ALL
