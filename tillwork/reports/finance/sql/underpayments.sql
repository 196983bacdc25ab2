SELECT entry_id, doc_id, settled_at, amount_due - amount_settled AS shortfall, seller_code, boss.code AS supervisor_code
FROM instalments
JOIN sales h USING (doc_id)
JOIN codes t ON t.kind = 'TERMS' AND t.code = h.terms AND t.version = h.terms_version
JOIN latest seller ON seller.kind = 'SELLER' AND seller.code = h.seller_code
JOIN latest boss ON boss.kind = 'SELLER' AND boss.code = seller.parent_code
WHERE settled_at IS NOT NULL AND amount_settled < amount_due AND (t.name ILIKE 'boleto%' OR t.name ILIKE 'deposit%')
