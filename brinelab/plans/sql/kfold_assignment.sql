WITH shuffled AS (
    SELECT *, row_number() OVER (ORDER BY md5('42:split:' || row_id), row_id) AS place, count(*) OVER () AS n
    FROM descriptors
    WHERE isfinite(COLUMNS(* EXCLUDE (row_id, dataset, structure_id, baseline_log_s, isotope_share)))
),
sides AS (
    SELECT *,
        CASE WHEN place <= ceil(n / 5) THEN 'test' ELSE 'train' END AS split
    FROM shuffled
)
SELECT row_id, ((row_number() OVER (ORDER BY md5('42:fold:' || row_id), row_id) - 1) % 5)::INT AS fold
FROM sides
WHERE split = 'train'
