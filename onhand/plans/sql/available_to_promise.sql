-- Finished stock per active model on 2026-03-20 minus what open orders have allocated.
WITH inventory AS (
    -- Finished-goods stock per active model on 2026-03-20.
    WITH am AS (
        SELECT CAST(assort_ts AS DATE) AS movement_date, direction, trim(model) AS model,
               pallet_type, CAST(sum(qty) AS DECIMAL(28, 4)) AS qty
        FROM assortments
        WHERE company = 'C1' AND model IS NOT NULL AND pallet_no IS NOT NULL
          AND assort_ts >= TIMESTAMP '2026-03-01' AND assort_ts < TIMESTAMP '2026-04-01'
        GROUP BY ALL
    ),
    loads AS (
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
    ),
    dom AS (
        SELECT CAST(delivery_ts AS DATE) AS delivery_date, model, pallet_type,
               CAST(sum(qty) AS DECIMAL(28, 4)) AS qty,
               CAST(sum(allocated_qty) AS DECIMAL(28, 4)) AS allocated_qty,
               CAST(sum(picked_qty) AS DECIMAL(28, 4)) AS picked_qty
        FROM items
        WHERE company = 'C1' AND delivery_ts >= TIMESTAMP '2026-03-01'
          AND delivery_ts < TIMESTAMP '2026-04-01' AND confirm_flag = 'F' AND interface_flag = 'F'
        GROUP BY ALL
    ),
    mmt AS (
        SELECT model,
               CAST(coalesce(sum(a_in), 0) AS DECIMAL(28, 4)) AS assort_in_qty,
               CAST(coalesce(sum(a_out), 0) AS DECIMAL(28, 4)) AS assort_out_qty,
               CAST(coalesce(sum(shipped), 0) AS DECIMAL(28, 4)) AS shipped_qty,
               CAST(coalesce(sum(domestic), 0) AS DECIMAL(28, 4)) AS domestic_qty
        FROM (
            SELECT model, CASE WHEN direction = 'IN' THEN qty END AS a_in,
                   CASE WHEN direction = 'OUT' THEN qty END AS a_out,
                   NULL AS shipped, NULL AS domestic
            FROM am WHERE movement_date <= DATE '2026-03-20'
            UNION ALL
            SELECT model, NULL, NULL, picked_qty, NULL FROM sh WHERE load_date <= DATE '2026-03-20'
            UNION ALL
            SELECT model, NULL, NULL, NULL, picked_qty FROM dom
            WHERE delivery_date <= DATE '2026-03-20'
        ) WHERE model IS NOT NULL
        GROUP BY model
    ),
    active AS (
        SELECT DISTINCT trim(model) AS model FROM models
        WHERE trim(status) = 'ACTIVE' AND model_type IS NOT NULL
          AND model_type NOT IN ('PACKING', 'SPECIAL') AND length(rtrim(model_type)) >= 3
    ),
    stock AS (
        SELECT trim(model) AS model, sum(opening_qty) AS opening_qty FROM stock_balance
        WHERE trim(company) = 'C1' AND trim(ym) = '202603' AND trim(site) IN ('S0', 'S1')
          AND trim(model) <> ''
        GROUP BY trim(model)
    )
    SELECT a.model,
           CAST(coalesce(s.opening_qty, 0) + coalesce(m.assort_in_qty, 0)
                - coalesce(m.shipped_qty, 0) - coalesce(m.assort_out_qty, 0) AS DECIMAL(28, 4))
               AS inventory_qty
    FROM active a
    LEFT JOIN stock s ON s.model = a.model
    LEFT JOIN mmt m ON m.model = a.model
),
loaded AS (
    SELECT DISTINCT invoice_no, order_no
    FROM (SELECT invoice_no, order_no, unnest(loads) AS load_ts FROM deliveries)
    WHERE load_ts < TIMESTAMP '2026-03-21'
),
items AS (
    SELECT trim(it.model) AS model, it.allocated_qty
    FROM (SELECT unnest(items) AS it FROM deliveries d
          ANTI JOIN loaded l ON l.invoice_no = d.invoice_no AND l.order_no = d.order_no)
),
reserved AS (SELECT model, sum(allocated_qty) AS qty FROM items GROUP BY model)
SELECT i.model, i.inventory_qty, CAST(coalesce(r.qty, 0) AS DECIMAL(28, 4)) AS reserved_qty,
       CAST(i.inventory_qty - coalesce(r.qty, 0) AS DECIMAL(28, 4)) AS available_qty
FROM inventory i LEFT JOIN reserved r ON r.model = i.model
