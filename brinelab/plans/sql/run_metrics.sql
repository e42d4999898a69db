WITH errors AS (
    SELECT *, y_exp - y_pred AS residual, abs(y_exp - y_pred) AS abs_error
    FROM prediction_log
    WHERE isfinite(y_exp) AND isfinite(y_pred)
)
SELECT model, train_set, test_set, split_no, count(*) AS n_rows,
    avg(residual * residual) AS mse, sqrt(avg(residual * residual)) AS rmse,
    CASE
        WHEN count(*) < 2 THEN NULL
        WHEN min(y_exp) = max(y_exp) THEN (max(abs_error) = 0)::DOUBLE
        ELSE 1 - avg(residual * residual) / var_pop(y_exp)
    END AS r2
FROM errors
GROUP BY ALL
