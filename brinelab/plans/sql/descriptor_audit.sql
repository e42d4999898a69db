WITH cells AS (
    SELECT row_id, feature, CASE WHEN isfinite(x) THEN x END AS x
    FROM descriptors UNPIVOT INCLUDE NULLS (
        x FOR feature IN (
            molwt, logp, tpsa, rotb, aroprop, hbd, hba, ring_count, fraction_csp3, heavy_atoms, bertz_ct,
            isotope_share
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
),
features AS (
    SELECT *, (SELECT var_samp(x) FROM cells WHERE cells.feature = layout.feature) AS variance,
        (SELECT avg(abs(r)) FROM pairs WHERE feature_a = layout.feature) AS mean_abs_r
    FROM layout
    WHERE feature IN (SELECT feature_a FROM pairs)
),
losers AS (
    SELECT CASE WHEN b.mean_abs_r > a.mean_abs_r + 1e-12 THEN b.feature ELSE a.feature END
    FROM pairs JOIN features a ON a.feature = feature_a JOIN features b ON b.feature = feature_b
    WHERE a.position < b.position AND abs(r) > 0.9
),
flags AS (
    SELECT feature, variance, mean_abs_r, coalesce(variance < 0.0001, false) AS low_variance,
        feature IN (FROM losers) AS redundant
    FROM features
)
SELECT *, NOT (low_variance OR redundant) AS kept FROM flags
