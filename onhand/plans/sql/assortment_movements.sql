-- March 2026 assortment quantity per day, direction, model and pallet type for company C1.
WITH am AS (
    SELECT CAST(assort_ts AS DATE) AS movement_date, direction, trim(model) AS model,
           pallet_type, CAST(sum(qty) AS DECIMAL(28, 4)) AS qty
    FROM assortments
    WHERE company = 'C1' AND model IS NOT NULL AND pallet_no IS NOT NULL
      AND assort_ts >= TIMESTAMP '2026-03-01' AND assort_ts < TIMESTAMP '2026-04-01'
    GROUP BY ALL
)
SELECT * FROM am
