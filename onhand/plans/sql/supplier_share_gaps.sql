-- Parts whose purchase shares valid on 2026-03-20 do not add up to 100 percent, per division.
WITH entries AS (
    SELECT trim(c.part_no) AS part_no, trim(e.division) AS division, e.share,
           (e.valid_from <= DATE '2026-03-20' AND e.valid_to > DATE '2026-03-20') AS valid
    FROM (SELECT part_no, unnest(suppliers) AS e FROM part_catalog) c
)
SELECT part_no, division,
       CAST(count(CASE WHEN valid THEN 1 END) AS BIGINT) AS entries,
       CAST(coalesce(sum(CASE WHEN valid THEN share END), 0) AS DECIMAL(28, 4)) AS total_share
FROM entries GROUP BY part_no, division
HAVING coalesce(sum(CASE WHEN valid THEN share END), 0) <> 100
