WITH figures AS (
    SELECT doc_month AS month, 'call_center' AS line, total AS amount FROM live WHERE op IN (500, 501) AND payment_status = 'E'
    UNION ALL
    SELECT doc_month, 'web', total FROM live WHERE op = 502 AND payment_status = 'E'
    UNION ALL
    SELECT doc_month, 'wholesale', total FROM live
    WHERE op = 503 AND terms <> 49
      AND (payment_status = 'E' OR seller_code IN (SELECT code FROM latest WHERE kind = 'SELLER' AND code_group = 'COMERCIAL'))
    UNION ALL
    SELECT date_trunc('month', paid.paid_at)::DATE, lower(rtrim(paid.method, ' ')), paid.amount
    FROM (SELECT unnest(access_payments) AS paid FROM partners)
    WHERE paid.paid_at IS NOT NULL AND upper(rtrim(paid.method, ' ')) IN ('RECURRING', 'SLIP')
    UNION ALL
    SELECT doc_month, 'cost_of_goods', quantity * cost
    FROM live JOIN lines USING (doc_id) LEFT JOIN costs USING (product_id) WHERE op BETWEEN 500 AND 504 AND unit <> 'KT'
)
SELECT month, line, round(coalesce(sum(amount), 0), 2) AS amount FROM figures GROUP BY ALL
