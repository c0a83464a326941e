-- Every distinct raw date text of the parts extracts with its parsed date and a flag.
WITH raw AS (
    SELECT 'receipts' AS table_name, 'receipt_date' AS column_name, receipt_date AS raw_text
    FROM receipts
    UNION ALL SELECT 'issues', 'issue_date', issue_date FROM issues
    UNION ALL SELECT 'part_master', 'stop_date', stop_date FROM part_master
),
counted AS (
    SELECT table_name, column_name, raw_text, CAST(count(*) AS BIGINT) AS rows
    FROM raw GROUP BY ALL
),
parsed AS (
    SELECT *, CASE WHEN regexp_full_match(trim(raw_text), '[0-9]{8}')
                   THEN CAST(try_strptime(trim(raw_text), '%Y%m%d') AS DATE) END AS value
    FROM counted
)
SELECT table_name, column_name, raw_text, value,
       value IS NULL AND raw_text IS NOT NULL AND trim(raw_text) <> '' AS flagged, rows
FROM parsed
