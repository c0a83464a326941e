-- Received transfer lines into or out of site S0 in March 2026, with direction.
SELECT CAST(received_ts AS DATE) AS received_date,
       CASE WHEN ln IS NOT NULL THEN transfer_no END AS transfer_no,
       ln.model AS model, ln.pallet_type AS pallet_type, ln.received_qty AS received_qty,
       from_site, to_site, CASE WHEN from_site = 'S0' THEN 'OUT' ELSE 'IN' END AS direction
FROM (SELECT *, unnest(CASE WHEN len(lines) > 0 THEN lines ELSE [NULL] END) AS ln
      FROM transfers)
WHERE (from_site = 'S0' OR to_site = 'S0') AND transfer_status = 'Transfered'
  AND receipt_status = 'Received'
  AND received_ts >= TIMESTAMP '2026-03-01' AND received_ts < TIMESTAMP '2026-04-01'
