WITH errors AS (
    SELECT *, y_exp - y_pred AS residual, abs(y_exp - y_pred) AS abs_error
    FROM prediction_log
    WHERE isfinite(y_exp) AND isfinite(y_pred)
),
variables(variable, edges) AS (
    VALUES ('heavy_atoms', [0, 20, 40, 60, 80, 200]), ('bertz_ct', [0, 500, 1000, 1500, 2500, 6000]),
        ('y_exp', [-20, -10, -8, -6, -4, -2, 0, 5])
),
bins AS (
    SELECT variable, (i - 1)::INT AS bin, edges[i]::DOUBLE AS lo, edges[i + 1]::DOUBLE AS hi
    FROM variables, range(1, len(edges)) AS positions(i)
),
points AS (
    SELECT errors.*, unnest(['heavy_atoms', 'bertz_ct', 'y_exp']) AS variable,
        unnest([heavy_atoms, bertz_ct, y_exp]) AS x
    FROM errors LEFT JOIN descriptors USING (row_id)
)
SELECT model, variable, bin, lo, hi, count(*) AS n_rows, sqrt(avg(residual * residual)) AS rmse,
    CASE
        WHEN count(*) < 2 THEN NULL
        WHEN min(y_exp) = max(y_exp) THEN (max(abs_error) = 0)::DOUBLE
        ELSE 1 - avg(residual * residual) / var_pop(y_exp)
    END AS r2,
    avg(y_exp) AS y_mean, stddev_samp(y_exp) AS y_std
FROM points JOIN bins USING (variable)
WHERE x <= hi AND (x > lo OR bin = 0 AND x = lo)
GROUP BY ALL
HAVING count(*) >= 20
