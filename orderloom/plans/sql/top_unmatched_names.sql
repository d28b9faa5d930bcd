SELECT catalog_id,
       row_number() OVER (PARTITION BY catalog_id ORDER BY count(DISTINCT doc_id) DESC, count(*) DESC, name)::INT
           AS name_rank,
       name, count(DISTINCT doc_id) AS order_count, count(*) AS line_count
FROM routed_items
WHERE route = 'review' AND catalog_id IS NOT NULL AND regexp_matches(name, '[^{space}]')
GROUP BY catalog_id, name
QUALIFY name_rank <= 10
