-- Finished-goods stock of each active model at the end of every day, 2026-03-01 to 2026-03-20.
WITH active AS (
    SELECT DISTINCT trim(model) AS model FROM models
    WHERE trim(status) = 'ACTIVE' AND model_type IS NOT NULL
      AND model_type NOT IN ('PACKING', 'SPECIAL') AND length(rtrim(model_type)) >= 3
),
stock AS (
    SELECT trim(model) AS model, sum(opening_qty) AS opening_qty FROM stock_balance
    WHERE trim(company) = 'C1' AND trim(ym) = '202603' AND trim(site) IN ('S0', 'S1')
      AND trim(model) <> ''
    GROUP BY trim(model)
),
moves AS (
    SELECT trim(model) AS model, CAST(assort_ts AS DATE) AS d,
           CASE direction WHEN 'IN' THEN qty WHEN 'OUT' THEN -qty END AS delta
    FROM assortments
    WHERE company = 'C1' AND model IS NOT NULL AND pallet_no IS NOT NULL
      AND assort_ts >= TIMESTAMP '2026-03-01' AND assort_ts < TIMESTAMP '2026-04-01'
),
loads AS (
    SELECT invoice_no, order_no, CAST(min(l) AS DATE) AS load_date
    FROM (SELECT invoice_no, order_no, unnest(loads) AS l FROM deliveries)
    WHERE l >= TIMESTAMP '2026-03-01' AND l < TIMESTAMP '2026-04-01'
    GROUP BY invoice_no, order_no
),
shipped AS (
    SELECT trim(it.model) AS model, l.load_date AS d, -it.picked_qty AS delta
    FROM (SELECT invoice_no, order_no, unnest(items) AS it FROM deliveries) i
    JOIN loads l ON l.invoice_no = i.invoice_no AND l.order_no = i.order_no
),
deltas AS (SELECT * FROM moves UNION ALL SELECT * FROM shipped),
days AS (SELECT CAST(unnest(generate_series(DATE '2026-03-01', DATE '2026-03-20',
                                            INTERVAL 1 DAY)) AS DATE) AS stock_date)
SELECT a.model, days.stock_date,
       CAST(coalesce(s.opening_qty, 0)
            + coalesce((SELECT sum(x.delta) FROM deltas x
                        WHERE x.model = a.model AND x.d <= days.stock_date), 0)
            AS DECIMAL(28, 4)) AS inventory_qty
FROM active a CROSS JOIN days LEFT JOIN stock s ON s.model = a.model
