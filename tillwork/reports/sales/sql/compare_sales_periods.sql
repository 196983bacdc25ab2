SELECT *
FROM (SELECT count(*) AS orders_1, coalesce(sum(total), 0) AS total_1, coalesce(sum(freight), 0) AS freight_1,
             total_1::DOUBLE / nullif(orders_1, 0) AS average_1
      FROM sales WHERE year(doc_date) = 2016)
POSITIONAL JOIN
     (SELECT count(*) AS orders_2, coalesce(sum(total), 0) AS total_2, coalesce(sum(freight), 0) AS freight_2,
             total_2::DOUBLE / nullif(orders_2, 0) AS average_2
      FROM sales WHERE doc_date BETWEEN DATE '2016-12-16' AND DATE '2017-12-15')
