WITH errors AS (
    SELECT *, y_exp - y_pred AS residual, abs(y_exp - y_pred) AS abs_error
    FROM prediction_log
    WHERE isfinite(y_exp) AND isfinite(y_pred)
)
SELECT model, make_timestamp(epoch_us(logged_at))::DATE AS log_day, count(*) AS n_rows,
    avg(residual) AS resid_mean, sqrt(avg(residual * residual)) AS rmse
FROM (SELECT DISTINCT * FROM errors)
GROUP BY ALL
