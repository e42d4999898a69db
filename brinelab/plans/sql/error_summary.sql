WITH errors AS (
    SELECT *, y_exp - y_pred AS residual, abs(y_exp - y_pred) AS abs_error
    FROM prediction_log
    WHERE isfinite(y_exp) AND isfinite(y_pred)
),
runs AS (
    SELECT model, train_set, test_set, split_no, sqrt(avg(pow(y_exp - y_pred, 2))) AS rmse
    FROM prediction_log
    WHERE isfinite(y_exp) AND isfinite(y_pred)
    GROUP BY ALL
),
pooled AS (
    SELECT model, count(*) AS n_rows, avg(residual) AS resid_mean, stddev_pop(residual) AS resid_std,
        quantile_cont(abs_error, 0.5) AS median_abs_err, quantile_cont(abs_error, 0.9) AS p90_abs_err,
        quantile_cont(abs_error, 0.95) AS p95_abs_err
    FROM errors
    GROUP BY model
),
over_runs AS (
    SELECT model, avg(rmse) AS rmse_mean, stddev_samp(rmse) AS rmse_std, min(rmse) AS rmse_min, max(rmse) AS rmse_max
    FROM runs
    GROUP BY model
)
SELECT * FROM pooled JOIN over_runs USING (model)
