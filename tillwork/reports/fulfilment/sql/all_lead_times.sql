WITH firsts AS (SELECT order_number, code, min(event_at) AS moment FROM main_flow GROUP BY ALL)
SELECT date_trunc('month', p.moment)::DATE, s.code,
       list_sort(list((epoch_us(s.moment) - epoch_us(p.moment)) // 1000000))
FROM firsts p JOIN firsts s USING (order_number)
WHERE p.code = 'P' AND s.code IN ('I', 'V', 'T') AND s.moment >= p.moment
GROUP BY 1, 2
