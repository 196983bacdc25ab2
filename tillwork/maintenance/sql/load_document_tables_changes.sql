-- What the job does to the tables, given its expected rows as the table "result".
UPDATE doc_headers SET payment_status = upper(rtrim(payment_status)), status = upper(rtrim(status)),
                       einvoice_status = upper(rtrim(einvoice_status));
UPDATE doc_lines SET unit = upper(rtrim(unit)), usage = upper(rtrim(usage));
DELETE FROM doc_lines WHERE doc_id NOT IN (SELECT doc_id FROM doc_headers)
