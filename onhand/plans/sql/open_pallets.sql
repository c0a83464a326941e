-- Pallets of company C1 whose latest movement up to 2026-03-20 is into stock.
WITH rows AS (
    SELECT * FROM assortments
    WHERE company = 'C1' AND pallet_no IS NOT NULL AND assort_ts < TIMESTAMP '2026-03-21'
),
latest AS (SELECT pallet_no, max(assort_ts) AS ts FROM rows GROUP BY pallet_no),
at_latest AS (
    SELECT r.* FROM rows r JOIN latest l ON r.pallet_no = l.pallet_no AND r.assort_ts = l.ts
)
SELECT pallet_no, max(assort_ts) AS last_in_ts,
       min(CASE WHEN direction = 'IN' THEN trim(model) END) AS model,
       min(CASE WHEN direction = 'IN' THEN pallet_type END) AS pallet_type,
       CAST(sum(CASE WHEN direction = 'IN' THEN qty END) AS DECIMAL(28, 4)) AS qty
FROM at_latest GROUP BY pallet_no
HAVING count(CASE WHEN direction = 'IN' THEN 1 END) > 0
   AND count(CASE WHEN direction = 'OUT' THEN 1 END) = 0
