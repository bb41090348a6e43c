SELECT note_no,
    CASE WHEN p.product_key IS NOT NULL THEN 'by_key'
         WHEN n.product_key IS NOT NULL THEN 'unknown_key'
         WHEN m.product_key IS NOT NULL THEN 'by_name'
         ELSE 'unresolved' END AS outcome,
    if(n.product_key IS NULL, m.product_key, p.product_key) AS resolved_key,
    (n.product_name <> p.product_name) IS TRUE AS name_differs,
    coalesce(len(recommendations), 0)::INT AS entries
FROM product_notes AS n
LEFT JOIN dim_product AS p ON p.product_key = n.product_key
LEFT JOIN ({{product_name_key_map}}) AS m ON m.product_name = n.product_name
