-- Daily part stocks from 2026-02-01 to 2026-03-31 that later bookings have changed.
WITH lines AS (
    SELECT DISTINCT entry_id, trim(receipt_date) AS t, trim(part_no) AS part_no, trim(cm) AS cm,
           qty AS change, entry_ts
    FROM receipts
    UNION ALL
    SELECT DISTINCT entry_id, trim(issue_date), trim(part_no), trim(cm), -qty, entry_ts
    FROM issues WHERE ledger = 'main'
),
dated AS (
    SELECT *, CAST(try_strptime(t, '%Y%m%d') AS DATE) AS d, CAST(entry_ts AS DATE) AS booked
    FROM lines
    WHERE regexp_full_match(t, '[0-9]{8}') AND part_no <> '' AND cm IS NOT NULL AND change <> 0
),
opening AS (
    SELECT trim(ym) AS ym, trim(part_no) AS part_no, trim(cm) AS cm,
           CASE WHEN count(opening_qty) = count(*) THEN sum(opening_qty) END AS opening_qty
    FROM part_opening WHERE trim(part_no) <> '' AND cm IS NOT NULL
    GROUP BY trim(ym), trim(part_no), trim(cm)
),
days AS (SELECT CAST(unnest(generate_series(DATE '2026-02-01', DATE '2026-03-31',
                                            INTERVAL 1 DAY)) AS DATE) AS day),
-- Only keys with a late line can differ.
late AS (SELECT DISTINCT part_no, cm FROM dated WHERE booked > d),
compared AS (
    SELECT days.day AS stock_date, o.part_no, o.cm, o.opening_qty + sum(x.change) AS stock_now,
           sum(CASE WHEN booked > day THEN x.change ELSE 0 END) AS correction,
           count(CASE WHEN booked > day THEN 1 END) AS late_lines
    FROM opening o SEMI JOIN late ON late.part_no = o.part_no AND late.cm = o.cm
    JOIN days ON strftime(days.day, '%Y%m') = o.ym
    JOIN dated x ON x.part_no = o.part_no AND x.cm = o.cm AND x.d BETWEEN date_trunc('month', day) AND day
    WHERE o.opening_qty IS NOT NULL
    GROUP BY days.day, o.part_no, o.cm, o.opening_qty
)
SELECT stock_date, part_no, cm, CAST(stock_now - correction AS DECIMAL(28, 4)) AS stock_then,
       CAST(stock_now AS DECIMAL(28, 4)) AS stock_now, CAST(correction AS DECIMAL(28, 4)) AS correction,
       late_lines
FROM compared WHERE correction <> 0
