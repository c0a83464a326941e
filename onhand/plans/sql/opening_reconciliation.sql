-- Stated March 2026 openings against February's opening rolled forward through February.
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
net AS (
    SELECT part_no, cm, sum(net) AS net FROM valid
    WHERE d BETWEEN DATE '2026-02-01' AND DATE '2026-02-28' GROUP BY part_no, cm
),
expected AS (
    SELECT o.part_no, o.cm, o.opening_qty + coalesce(n.net, 0) AS expected_qty
    FROM openings o LEFT JOIN net n ON n.part_no = o.part_no AND n.cm = o.cm
    WHERE o.ym = '202602'
),
stated AS (SELECT part_no, cm, opening_qty AS stated_qty FROM openings WHERE ym = '202603'),
cmp AS (
    SELECT coalesce(e.part_no, s.part_no) AS part_no, coalesce(e.cm, s.cm) AS cm,
           CAST(e.expected_qty AS DECIMAL(28, 4)) AS expected_qty,
           CAST(s.stated_qty AS DECIMAL(28, 4)) AS stated_qty
    FROM expected e FULL JOIN stated s ON e.part_no = s.part_no AND e.cm = s.cm
)
SELECT part_no, cm, expected_qty, stated_qty,
       CAST(stated_qty - expected_qty AS DECIMAL(28, 4)) AS difference
FROM cmp WHERE expected_qty IS DISTINCT FROM stated_qty
