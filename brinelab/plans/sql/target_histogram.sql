WITH ranges AS (
    SELECT dataset, 0.5 * (min(log_s) = max(log_s))::INT AS pad, min(log_s) - pad AS a, max(log_s) + pad AS b
    FROM descriptors
    WHERE isfinite(log_s)
    GROUP BY dataset
),
counts AS (
    SELECT dataset, least(floor((log_s - a) * 40 / (b - a)), 39)::INT AS bin, count(*) AS n_rows
    FROM descriptors JOIN ranges USING (dataset)
    WHERE isfinite(log_s)
    GROUP BY ALL
)
SELECT dataset, bin, a + bin * (b - a) / 40 AS lo, a + (bin + 1) * (b - a) / 40 AS hi, coalesce(n_rows, 0) AS n_rows
FROM (SELECT *, unnest(range(40))::INT AS bin FROM ranges) LEFT JOIN counts USING (dataset, bin)
