WITH sides AS (
    SELECT row_id, if(
        row_number() OVER (ORDER BY md5('42:split:' || row_id), row_id) <= ceil(count(*) OVER () / 5), 'test', 'train'
    ) AS split
    FROM descriptors
    WHERE isfinite(COLUMNS(* EXCLUDE (row_id, dataset, structure_id, baseline_log_s, isotope_share)))
),
measures AS (
    SELECT * EXCLUDE (dataset, structure_id, baseline_log_s, isotope_share) FROM descriptors
),
known AS (
    SELECT if(isfinite(COLUMNS(*)), COLUMNS(*), NULL) FROM measures
)
SELECT * FROM known LEFT JOIN sides USING (row_id)
