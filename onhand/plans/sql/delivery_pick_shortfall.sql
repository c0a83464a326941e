-- Items of company C1's March 2026 deliveries picked short of the ordered quantity.
WITH loads AS (
    SELECT invoice_no, order_no, CAST(min(l) AS DATE) AS load_date
    FROM (SELECT invoice_no, order_no, unnest(loads) AS l FROM deliveries)
    WHERE l >= TIMESTAMP '2026-03-01' AND l < TIMESTAMP '2026-04-01'
    GROUP BY invoice_no, order_no
),
items AS (
    SELECT invoice_no, order_no, company, delivery_ts, updated_ts AS delivery_updated_ts,
           trim(it.model) AS model, it.pallet_type, it.qty, it.allocated_qty, it.picked_qty,
           it.confirm_flag, it.interface_flag, it.updated_ts AS item_updated_ts
    FROM (SELECT *, unnest(items) AS it FROM deliveries)
),
sh AS (
    SELECT l.invoice_no, l.order_no, l.load_date, p.model, p.picked_qty
    FROM loads l
    LEFT JOIN (SELECT invoice_no, order_no, model,
                      CAST(sum(picked_qty) AS DECIMAL(28, 4)) AS picked_qty
               FROM items GROUP BY invoice_no, order_no, model) p
      ON p.invoice_no = l.invoice_no AND p.order_no = l.order_no
)
SELECT invoice_no, order_no, model, pallet_type, qty, allocated_qty, picked_qty,
       CAST(qty - coalesce(picked_qty, 0) AS DECIMAL(28, 4)) AS short_qty
FROM items
WHERE company = 'C1' AND delivery_ts >= TIMESTAMP '2026-03-01'
  AND delivery_ts < TIMESTAMP '2026-04-01' AND (picked_qty IS NULL OR picked_qty < qty)
