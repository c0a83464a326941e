-- Number-like codes brought to five digits, one row per distinct text.
WITH raw AS (
    SELECT 'deliveries' AS table_name, 'invoice_no' AS column_name, invoice_no AS raw_text FROM deliveries
    UNION ALL
    SELECT 'deliveries', 'order_no', order_no FROM deliveries
    UNION ALL
    SELECT 'part_master', 'disposal_code', disposal_code FROM part_master
),
counted AS (SELECT table_name, column_name, raw_text, count(*) AS n FROM raw GROUP BY ALL),
valued AS (
    SELECT *, CASE WHEN regexp_full_match(raw_text, '[ \t\n\x0b\x0c\r]*[+-]?[0-9]+[ \t\n\x0b\x0c\r]*')
                   THEN try_cast(trim(raw_text, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))
                                 AS INTEGER) END AS v
    FROM counted
)
SELECT table_name, column_name, raw_text,
       CASE WHEN v IS NULL AND raw_text IS NOT NULL THEN raw_text
            ELSE CASE WHEN v < 0 THEN '-' ELSE '' END
                 || repeat('0', greatest(5 - length(CAST(abs(coalesce(v, 0)) AS VARCHAR)), 0))
                 || CAST(abs(coalesce(v, 0)) AS VARCHAR) END AS code,
       coalesce(v, 0) AS int_value,
       v IS NULL AND regexp_matches(coalesce(raw_text, ''), '[^ \t\n\x0b\x0c\r]') AS flagged, n AS "rows"
FROM valued
