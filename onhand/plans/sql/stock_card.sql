-- Opening and every line of each reported part from 2026-03-01 to 2026-03-20, with running balances.
WITH lines AS (
    SELECT DISTINCT 'receipt' AS source, entry_id, trim(receipt_date) AS t, trim(part_no) AS part_no,
           trim(cm) AS cm, coalesce(qty, 0) AS change, entry_ts
    FROM receipts
    UNION ALL
    SELECT DISTINCT 'issue', entry_id, trim(issue_date), trim(part_no), trim(cm), -coalesce(qty, 0),
           entry_ts
    FROM issues WHERE ledger = 'main'
),
dated AS (
    SELECT *, CAST(try_strptime(t, '%Y%m%d') AS DATE) AS d
    FROM lines WHERE regexp_full_match(t, '[0-9]{8}') AND part_no <> '' AND cm IS NOT NULL
),
opening AS (
    SELECT trim(part_no) AS part_no, trim(cm) AS cm,
           CASE WHEN count(opening_qty) = count(*) THEN sum(opening_qty) END AS opening_qty
    FROM part_opening WHERE trim(ym) = '202603' AND trim(part_no) <> '' AND cm IS NOT NULL
    GROUP BY trim(part_no), trim(cm)
),
card AS (
    SELECT part_no, cm, 'opening' AS source, CAST(NULL AS BIGINT) AS entry_id, CAST(NULL AS DATE) AS d,
           CAST(NULL AS TIMESTAMP) AS entry_ts, 0 AS change, opening_qty, 0 AS place
    FROM opening
    UNION ALL
    SELECT part_no, cm, source, entry_id, d, entry_ts, change, opening_qty,
           CASE source WHEN 'receipt' THEN 1 ELSE 2 END
    FROM dated JOIN opening USING (part_no, cm)
    WHERE d BETWEEN DATE '2026-03-01' AND DATE '2026-03-20'
)
SELECT part_no, cm, row_number() OVER lines - 1 AS line_no, source, entry_id, d AS movement_date,
       CAST(change AS DECIMAL(28, 4)) AS change_qty,
       CAST(opening_qty + sum(change) OVER lines AS DECIMAL(28, 4)) AS balance_qty
FROM card
WINDOW lines AS (PARTITION BY part_no, cm ORDER BY d NULLS FIRST, entry_ts, place, entry_id
                 ROWS UNBOUNDED PRECEDING)
