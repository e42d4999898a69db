WITH errors AS (
    SELECT *, y_exp - y_pred AS residual, abs(y_exp - y_pred) AS abs_error
    FROM prediction_log
    WHERE isfinite(y_exp) AND isfinite(y_pred)
),
described AS (
    SELECT * FROM errors LEFT JOIN descriptors USING (row_id)
),
points AS (
    SELECT model, feature, CASE WHEN isfinite(x) THEN x END AS x, CASE WHEN isfinite(x) THEN residual END AS y
    FROM described UNPIVOT INCLUDE NULLS (
        x FOR feature IN (molwt, logp, tpsa, rotb, aroprop, hbd, hba, ring_count, fraction_csp3, heavy_atoms, bertz_ct)
    )
)
SELECT model, feature, count(x) AS n_rows, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM points
GROUP BY ALL
