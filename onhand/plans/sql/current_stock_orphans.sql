-- Current-stock rows whose part has no opening row for March 2026.
WITH opening AS (
    SELECT DISTINCT trim(part_no) AS part_no, trim(cm) AS cm FROM part_opening
    WHERE trim(ym) = '202603' AND trim(part_no) <> '' AND cm IS NOT NULL
)
SELECT trim(c.part_no) AS part_no, trim(c.cm) AS cm, c.stock_qty, c.area, c.updated_ts
FROM part_stock_current c
WHERE trim(c.part_no) <> '' AND c.cm IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM opening o
                  WHERE o.part_no = trim(c.part_no) AND o.cm = trim(c.cm))
