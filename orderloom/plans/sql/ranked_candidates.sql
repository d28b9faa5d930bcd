-- Every ordered name with every name of its catalog, best first.
SELECT catalog_id, asked.name, listed.name AS candidate, product_id, catalog_pos, coalesce(score, 0) AS score,
       row_number() OVER (PARTITION BY catalog_id, asked.name ORDER BY coalesce(score, 0) DESC, catalog_pos)::INT
           AS candidate_rank
FROM (SELECT DISTINCT catalog_id, name FROM raw_lines) AS asked
LEFT JOIN catalog_names AS listed USING (catalog_id)
LEFT JOIN name_similarity ON a = asked.name AND b = listed.name
