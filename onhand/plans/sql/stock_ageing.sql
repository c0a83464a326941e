-- Stock on hand on 2026-03-20 by the day it was received, newest receipts first.
WITH lines AS (
    SELECT DISTINCT 'receipt' AS source, entry_id, trim(receipt_date) AS t, trim(part_no) AS part_no,
           trim(cm) AS cm, qty, 'main' AS ledger
    FROM receipts WHERE trim(part_no) <> '' AND cm IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'issue', entry_id, trim(issue_date), trim(part_no), trim(cm), qty, ledger
    FROM issues WHERE trim(part_no) <> '' AND cm IS NOT NULL
),
dated AS (
    SELECT *, CASE WHEN regexp_full_match(t, '[0-9]{8}')
                   THEN CAST(try_strptime(t, '%Y%m%d') AS DATE) END AS d
    FROM lines
),
opening AS (
    SELECT trim(part_no) AS part_no, trim(cm) AS cm,
           CASE WHEN count(opening_qty) = count(*) THEN sum(opening_qty) END AS opening_qty
    FROM part_opening WHERE trim(ym) = '202603' AND trim(part_no) <> '' AND cm IS NOT NULL
    GROUP BY trim(part_no), trim(cm)
),
balance AS (
    SELECT o.part_no, o.cm, o.opening_qty + coalesce(sum(
               CASE WHEN source = 'receipt' THEN qty WHEN ledger = 'main' THEN -qty END), 0) AS qty
    FROM opening o LEFT JOIN dated x ON x.part_no = o.part_no AND x.cm = o.cm
                                    AND x.d BETWEEN DATE '2026-03-01' AND DATE '2026-03-20'
    GROUP BY o.part_no, o.cm, o.opening_qty
),
days AS (
    SELECT part_no, cm, d, sum(qty) AS received FROM dated
    WHERE source = 'receipt' AND qty > 0 AND d <= DATE '2026-03-20' GROUP BY ALL
),
-- What the days after each day have received.
newer AS (
    SELECT a.part_no, a.cm, a.d, a.received, coalesce(sum(b.received), 0) AS newer
    FROM days a LEFT JOIN days b ON b.part_no = a.part_no AND b.cm = a.cm AND b.d > a.d
    GROUP BY ALL
),
covered AS (
    SELECT b.part_no, b.cm, n.d AS received_date, least(n.received, b.qty - n.newer) AS remaining
    FROM balance b JOIN newer n ON n.part_no = b.part_no AND n.cm = b.cm WHERE b.qty > 0
),
uncovered AS (
    SELECT b.part_no, b.cm, CAST(NULL AS DATE), b.qty - coalesce(sum(n.received), 0) AS remaining
    FROM balance b LEFT JOIN days n ON n.part_no = b.part_no AND n.cm = b.cm
    WHERE b.qty > 0 GROUP BY b.part_no, b.cm, b.qty
)
SELECT part_no, cm, received_date, CAST(DATE '2026-03-20' - received_date AS INTEGER) AS age_days,
       CAST(remaining AS DECIMAL(28, 4)) AS remaining_qty
FROM (SELECT * FROM covered UNION ALL SELECT * FROM uncovered) WHERE remaining > 0
