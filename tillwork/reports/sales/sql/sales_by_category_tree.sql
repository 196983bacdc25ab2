WITH RECURSIVE category AS (SELECT code, parent_code FROM latest WHERE kind = 'CATEGORY'),
below(top, code) AS (
    SELECT code, code FROM category
    UNION
    SELECT b.top, c.code FROM below b JOIN category c ON c.parent_code = b.code
),
sold AS (SELECT p.category_code, l.net FROM sales h JOIN lines l USING (doc_id) JOIN products p USING (product_id))
SELECT b.top AS category_code,
       count(s.category_code) FILTER (b.code = b.top) AS line_count,
       coalesce(sum(s.net) FILTER (b.code = b.top), 0) AS net,
       count(s.category_code) AS tree_line_count, coalesce(sum(s.net), 0) AS tree_net
FROM below b LEFT JOIN sold s ON s.category_code = b.code
GROUP BY b.top
