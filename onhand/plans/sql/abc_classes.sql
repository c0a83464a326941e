-- Parts by number of picks over the whole issue ledger, in classes A (80 percent), B (95) and C.
WITH lines AS (
    SELECT DISTINCT entry_id, trim(part_no) AS part_no, trim(cm) AS cm,
           CASE WHEN regexp_full_match(trim(issue_date), '[0-9]{8}')
                THEN CAST(try_strptime(trim(issue_date), '%Y%m%d') AS DATE) END AS d
    FROM issues WHERE qty > 0
),
picked AS (
    SELECT part_no, cm, count(*) AS picks FROM lines
    WHERE d IS NOT NULL AND part_no <> '' AND cm IS NOT NULL
    GROUP BY part_no, cm
),
ranked AS (
    SELECT *, row_number() OVER best AS pick_rank, sum(picks) OVER best - picks AS better,
           sum(picks) OVER () AS total
    FROM picked
    WINDOW best AS (ORDER BY picks DESC, part_no, cm ROWS UNBOUNDED PRECEDING)
)
SELECT part_no, cm, picks, pick_rank,
       CASE WHEN 100 * better < 80 * total THEN 'A' WHEN 100 * better < 95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
