-- Storage locations of each part, one row per filled slot.
WITH m AS (
    SELECT trim(part_no) AS part_no, trim(cm) AS cm,
           [location_1, location_2, location_3, location_4, location_5, location_6, location_7,
            location_8] AS locs
    FROM part_master WHERE trim(part_no) <> '' AND cm IS NOT NULL
),
slots AS (
    SELECT part_no, cm, CAST(generate_subscripts(locs, 1) AS INTEGER) AS slot,
           trim(unnest(locs)) AS location
    FROM m
)
SELECT part_no, cm, slot, location FROM slots WHERE location <> ''
