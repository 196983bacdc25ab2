SELECT *, (row_number() OVER (ORDER BY quantity DESC, product_id))::INT AS place
FROM (SELECT product_id, sum(coalesce(l.quantity, 0)) AS quantity
      FROM live JOIN lines l USING (doc_id) JOIN products USING (product_id)
      WHERE l.usage = 'D' GROUP BY ALL)
QUALIFY place <= 300
