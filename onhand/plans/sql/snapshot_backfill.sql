-- Morning part snapshots rebuilt for every day from 2026-02-01 to 2026-03-20.
WITH lines AS (
    SELECT DISTINCT 'receipt' AS source, entry_id, receipt_date AS date_text, part_no, cm, qty,
           CAST(NULL AS VARCHAR) AS ledger
    FROM receipts
    UNION ALL
    SELECT DISTINCT 'issue', entry_id, issue_date, part_no, cm, qty, ledger FROM issues
),
valid AS (
    SELECT trim(part_no) AS part_no, trim(cm) AS cm,
           CASE WHEN regexp_full_match(trim(date_text), '[0-9]{8}')
                THEN CAST(try_strptime(trim(date_text), '%Y%m%d') AS DATE) END AS d,
           CASE WHEN source = 'receipt' THEN qty
                WHEN source = 'issue' AND ledger = 'main' THEN -qty END AS net
    FROM lines WHERE trim(part_no) <> '' AND cm IS NOT NULL
),
daily AS (
    SELECT part_no, cm, d, sum(net) AS net FROM valid WHERE d IS NOT NULL GROUP BY ALL
),
openings AS (
    SELECT trim(ym) AS ym, trim(part_no) AS part_no, trim(cm) AS cm, min(division) AS division,
           CASE WHEN count(opening_qty) = count(*) THEN sum(opening_qty) END AS opening_qty
    FROM part_opening WHERE trim(part_no) <> '' AND cm IS NOT NULL
    GROUP BY trim(ym), trim(part_no), trim(cm)
),
days AS (SELECT CAST(unnest(generate_series(DATE '2026-02-01', DATE '2026-03-20',
                                            INTERVAL 1 DAY)) AS DATE) AS day),
grid AS (
    SELECT o.*, days.day FROM openings o JOIN days ON strftime(days.day, '%Y%m') = o.ym
),
bal AS (
    SELECT g.day, g.part_no, g.cm, g.division,
           g.opening_qty + coalesce(sum(x.net), 0) AS balance_qty
    FROM grid g
    LEFT JOIN daily x ON x.part_no = g.part_no AND x.cm = g.cm
                     AND x.d BETWEEN date_trunc('month', g.day) AND g.day
    GROUP BY g.day, g.part_no, g.cm, g.division, g.opening_qty
),
candidates AS (
    SELECT trim(c.part_no) AS part_no, trim(e.division) AS division,
           trim(e.supplier_code) AS code, e.share, e.valid_from, e.valid_to
    FROM (SELECT part_no, unnest(suppliers) AS e FROM part_catalog) c
),
ranked AS (
    SELECT b.day, b.part_no, b.cm, c.code,
           row_number() OVER (PARTITION BY b.day, b.part_no, b.cm
                              ORDER BY c.share DESC NULLS LAST, c.code) AS rn
    FROM bal b JOIN candidates c
      ON c.part_no = b.part_no AND c.division = b.division
     AND c.valid_from <= b.day AND c.valid_to > b.day
)
SELECT b.day AS snapshot_date, b.part_no, b.cm, coalesce(r.code, '') AS supplier_code,
       CAST(coalesce(b.balance_qty, 0) AS DECIMAL(28, 4)) AS stock_qty, '999' AS revision,
       CAST(b.day + INTERVAL 6 HOUR AS TIMESTAMP) AS inserted_ts
FROM bal b
LEFT JOIN ranked r ON r.day = b.day AND r.part_no = b.part_no AND r.cm = b.cm AND r.rn = 1
