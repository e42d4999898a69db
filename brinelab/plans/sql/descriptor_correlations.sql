WITH cells AS (
    SELECT row_id, feature, CASE WHEN isfinite(x) THEN x END AS x
    FROM descriptors UNPIVOT INCLUDE NULLS (
        x FOR feature IN (
            log_s, molwt, logp, tpsa, rotb, aroprop, hbd, hba, ring_count, fraction_csp3, heavy_atoms, bertz_ct
        )
    )
),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS n_rows,
        CASE WHEN count(DISTINCT a.x + 0 * b.x) > 1 AND count(DISTINCT b.x + 0 * a.x) > 1 THEN corr(a.x, b.x) END AS r
    FROM cells a JOIN cells b USING (row_id)
    GROUP BY ALL
),
layout AS (
    SELECT column_name AS feature, row_number() OVER () AS position FROM (DESCRIBE descriptors)
)
SELECT pairs.*, coalesce(feature_a != 'log_s' AND a.position < b.position AND abs(r) > 0.9, false) AS collinear
FROM pairs JOIN layout a ON a.feature = feature_a JOIN layout b ON b.feature = feature_b
