-- Parts carrying at least 1 percent of all kept issue lines.
WITH lines AS (
    SELECT DISTINCT 'receipt' AS source, entry_id, receipt_date AS date_text, part_no, cm,
           warehouse, qty, CAST(NULL AS VARCHAR) AS reject_flag, CAST(NULL AS VARCHAR) AS ledger,
           entry_ts
    FROM receipts
    UNION ALL
    SELECT DISTINCT 'issue', entry_id, issue_date, part_no, cm, warehouse, qty, reject_flag,
           ledger, entry_ts
    FROM issues
),
checked AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(date_text), '[0-9]{8}')
                THEN CAST(try_strptime(trim(date_text), '%Y%m%d') AS DATE) END AS d
    FROM lines
),
reasoned AS (
    SELECT *, CASE WHEN d IS NULL THEN 'bad_date'
                   WHEN part_no IS NULL OR trim(part_no) = '' OR cm IS NULL THEN 'bad_key'
                   WHEN qty IS NULL THEN 'null_qty' END AS reason
    FROM checked
),
kept AS (
    SELECT source, entry_id, d AS movement_date, trim(part_no) AS part_no, trim(cm) AS cm,
           trim(warehouse) AS warehouse, qty, trim(reject_flag) AS reject_flag, ledger, entry_ts
    FROM reasoned WHERE reason IS NULL
),
issue_lines AS (SELECT part_no, cm FROM kept WHERE source = 'issue')
SELECT part_no, cm, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM issue_lines) AS line_share
FROM issue_lines GROUP BY part_no, cm
HAVING CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM issue_lines) >= 0.01
