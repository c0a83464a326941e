-- Ledger lines extracted more than once, with their copy counts.
SELECT 'receipt' AS source, entry_id, CAST(count(*) AS BIGINT) AS copies
FROM receipts GROUP BY entry_id HAVING count(*) > 1
UNION ALL
SELECT 'issue', entry_id, CAST(count(*) AS BIGINT) FROM issues
GROUP BY entry_id HAVING count(*) > 1
