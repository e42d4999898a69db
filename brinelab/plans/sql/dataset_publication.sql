WITH size AS (
    SELECT count(*) AS n, ceil(n / 5)::bigint AS n_test
    FROM descriptors
    WHERE isfinite(COLUMNS(* EXCLUDE (row_id, dataset, structure_id, baseline_log_s, isotope_share)))
)
SELECT 1 AS release, unnest(['export', 'train', 'test']) AS output, unnest(['csv', 'parquet', 'parquet']) AS format,
    unnest([n, n - n_test, n_test]) AS n_rows
FROM size
