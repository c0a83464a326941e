-- Received transfer quantity into and out of every site per model in March 2026.
WITH lines AS (
    SELECT from_site, to_site, trim(ln.model) AS model, ln.received_qty AS q
    FROM (SELECT *, unnest(lines) AS ln FROM transfers)
    WHERE transfer_status = 'Transfered' AND receipt_status = 'Received'
      AND received_ts >= TIMESTAMP '2026-03-01' AND received_ts < TIMESTAMP '2026-04-01'
),
flows AS (
    SELECT to_site AS site, model, q AS in_q, NULL AS out_q FROM lines
    UNION ALL
    SELECT from_site, model, NULL, q FROM lines
)
SELECT site, model, CAST(coalesce(sum(in_q), 0) AS DECIMAL(28, 4)) AS in_qty,
       CAST(coalesce(sum(out_q), 0) AS DECIMAL(28, 4)) AS out_qty,
       CAST(coalesce(sum(in_q), 0) - coalesce(sum(out_q), 0) AS DECIMAL(28, 4)) AS net_qty
FROM flows GROUP BY site, model
