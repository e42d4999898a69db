WITH known AS (
    SELECT * FROM descriptors WHERE isfinite(log_s)
)
SELECT structure_id, count(DISTINCT narrow.row_id) AS n_narrow, count(DISTINCT wide.row_id) AS n_wide,
    avg(narrow.log_s) AS narrow_mean, avg(wide.log_s) AS wide_mean, max(abs(narrow.log_s - wide.log_s)) AS max_gap
FROM known narrow JOIN known wide USING (structure_id)
WHERE narrow.dataset = 'narrow' AND wide.dataset = 'wide'
GROUP BY ALL
