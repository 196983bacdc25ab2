SELECT doc_id, order_number, einvoice_status, answer.response_date, answer.hhmmss, answer.message
FROM (SELECT *, unnest(responses) AS answer, generate_subscripts(responses, 1) AS answer_no FROM live
      WHERE op IN (550, 556, 600) AND einvoice_status <> 'A')
WHERE answer.response_date IS NOT NULL AND answer.hhmmss IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY answer.response_date DESC, answer.hhmmss DESC, answer_no DESC) = 1
