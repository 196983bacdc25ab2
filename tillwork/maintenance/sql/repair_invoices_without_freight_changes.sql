-- What the job does to the tables, given its expected rows as the table "result".
UPDATE doc_lines SET icms_base = 0, icms_rate = 0, icms = 0
WHERE upper(rtrim(unit)) = 'KT' AND doc_id IN (SELECT doc_id FROM result);
UPDATE doc_lines SET taxes = [
    {tax: t.tax, incidence: t.incidence, base: icms_base, reduced_base: icms_base, rate: t.rate,
     amount: round(icms_base * t.rate * 0.01, 2)}
    FOR t IN taxes IF (t.incidence = 3 OR t.tax = 1 AND t.incidence = 0) IS NOT TRUE]
WHERE doc_id IN (SELECT doc_id FROM result);
UPDATE doc_headers SET total = r.total, icms_base = r.icms_base, icms = r.icms,
                       freight = 0, freight_icms_base = 0, freight_icms = 0
FROM result r WHERE r.doc_id = doc_headers.doc_id
