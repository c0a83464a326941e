-- Openings of February to April 2026 derived from February's stated opening.
WITH lines AS (
    SELECT DISTINCT 'receipt' AS source, entry_id, receipt_date AS date_text, part_no, cm, qty,
           CAST(NULL AS VARCHAR) AS ledger, entry_ts
    FROM receipts
    UNION ALL
    SELECT DISTINCT 'issue', entry_id, issue_date, part_no, cm, qty, ledger, entry_ts FROM issues
),
valid AS (
    SELECT source, entry_id, trim(part_no) AS part_no, trim(cm) AS cm, entry_ts,
           CASE WHEN regexp_full_match(trim(date_text), '[0-9]{8}')
                THEN CAST(try_strptime(trim(date_text), '%Y%m%d') AS DATE) END AS d,
           CASE WHEN source = 'receipt' THEN qty
                WHEN source = 'issue' AND ledger = 'main' THEN -qty END AS net
    FROM lines WHERE trim(part_no) <> '' AND cm IS NOT NULL
),
openings AS (
    SELECT trim(ym) AS ym, trim(part_no) AS part_no, trim(cm) AS cm,
           CASE WHEN count(opening_qty) = count(*) THEN sum(opening_qty) END AS opening_qty
    FROM part_opening WHERE trim(part_no) <> '' AND cm IS NOT NULL
    GROUP BY trim(ym), trim(part_no), trim(cm)
),
base AS (SELECT part_no, cm, opening_qty FROM openings WHERE ym = '202602'),
net AS (
    SELECT part_no, cm,
           sum(CASE WHEN d BETWEEN DATE '2026-02-01' AND DATE '2026-02-28' THEN net END) AS feb,
           sum(CASE WHEN d BETWEEN DATE '2026-03-01' AND DATE '2026-03-31' THEN net END) AS mar
    FROM valid GROUP BY part_no, cm
)
SELECT b.part_no, b.cm, m.ym,
       CAST(CASE m.ym WHEN '202602' THEN b.opening_qty
                      WHEN '202603' THEN b.opening_qty + coalesce(n.feb, 0)
                      ELSE b.opening_qty + coalesce(n.feb, 0) + coalesce(n.mar, 0) END
            AS DECIMAL(28, 4)) AS opening_qty
FROM base b
CROSS JOIN (VALUES ('202602'), ('202603'), ('202604')) m(ym)
LEFT JOIN net n ON n.part_no = b.part_no AND n.cm = b.cm
