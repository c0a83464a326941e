-- March 2026 finished stock per model for company C1 at sites S0 and S1.
SELECT '202603' AS ym, trim(model) AS model,
       CAST(sum(opening_qty) AS DECIMAL(28, 4)) AS opening_qty,
       CAST(sum(in_qty) AS DECIMAL(28, 4)) AS in_qty,
       CAST(sum(out_qty) AS DECIMAL(28, 4)) AS out_qty,
       CAST(sum(closing_qty) AS DECIMAL(28, 4)) AS closing_qty
FROM stock_balance
WHERE trim(company) = 'C1' AND trim(ym) = '202603' AND trim(site) IN ('S0', 'S1')
  AND trim(model) <> ''
GROUP BY trim(model)
