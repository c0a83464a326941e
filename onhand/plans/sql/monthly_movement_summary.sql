-- Received and issued quantity per part and calendar month over the whole ledger.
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
)
SELECT part_no, cm, strftime(movement_date, '%Y%m') AS ym,
       CAST(coalesce(sum(CASE WHEN source = 'receipt' THEN qty END), 0) AS DECIMAL(28, 4))
           AS received_qty,
       CAST(coalesce(sum(CASE WHEN source = 'issue' AND ledger = 'main' THEN qty END), 0)
            AS DECIMAL(28, 4)) AS issued_main_qty,
       CAST(coalesce(sum(CASE WHEN source = 'issue' AND ledger = 'extra' THEN qty END), 0)
            AS DECIMAL(28, 4)) AS issued_extra_qty,
       CAST(count(CASE WHEN source = 'receipt' THEN 1 END) AS BIGINT) AS receipt_lines,
       CAST(count(CASE WHEN source = 'issue' THEN 1 END) AS BIGINT) AS issue_lines
FROM kept GROUP BY ALL
