WITH errors AS (
    SELECT *, y_exp - y_pred AS residual, abs(y_exp - y_pred) AS abs_error
    FROM prediction_log
    WHERE isfinite(y_exp) AND isfinite(y_pred)
),
described AS (
    SELECT * FROM errors LEFT JOIN descriptors USING (row_id)
)
SELECT log_id, model, variable, x, residual
FROM described UNPIVOT (x FOR variable IN (y_pred, y_exp, logp, bertz_ct, molwt))
WHERE isfinite(x)
