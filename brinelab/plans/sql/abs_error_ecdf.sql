WITH errors AS (
    SELECT *, y_exp - y_pred AS residual, abs(y_exp - y_pred) AS abs_error
    FROM prediction_log
    WHERE isfinite(y_exp) AND isfinite(y_pred)
)
SELECT model, row_number() OVER (PARTITION BY model ORDER BY abs_error) AS place, abs_error,
    place / count(*) OVER (PARTITION BY model) AS cdf
FROM errors
