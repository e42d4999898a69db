WITH shuffled AS (
    SELECT *, row_number() OVER (ORDER BY md5('42:split:' || row_id), row_id) AS place, count(*) OVER () AS n
    FROM descriptors
    WHERE isfinite(COLUMNS(* EXCLUDE (row_id, dataset, structure_id, baseline_log_s, isotope_share)))
),
sides AS (
    SELECT *,
        CASE
            WHEN place <= ceil(n / 10) THEN 'test' WHEN place <= ceil(n / 5) THEN 'validation' ELSE 'train'
        END AS split
    FROM shuffled
)
SELECT row_id, split, count(*) OVER (PARTITION BY split) AS split_rows, (split_rows + 63) // 64 AS split_batches
FROM sides
