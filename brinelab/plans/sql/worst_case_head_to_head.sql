WITH errors AS (
    SELECT *, y_exp - y_pred AS residual, abs(y_exp - y_pred) AS abs_error
    FROM prediction_log
    WHERE isfinite(y_exp) AND isfinite(y_pred)
),
worst AS (
    SELECT *, abs_error AS rf_error FROM errors
    WHERE model = 'RF'
    QUALIFY row_number() OVER (PARTITION BY train_set, test_set, split_no ORDER BY abs_error DESC, log_id) = 1
),
replies AS (
    SELECT train_set, test_set, split_no, row_id, arg_max(abs_error, log_id) AS mlp_error
    FROM errors
    WHERE model = 'MLP_ext'
    GROUP BY ALL
)
SELECT train_set, test_set, split_no, row_id, rf_error, mlp_error,
    CASE sign(rf_error - mlp_error) WHEN -1 THEN 'RF' WHEN 1 THEN 'MLP_ext' WHEN 0 THEN 'tie' END AS winner,
    abs(rf_error - mlp_error) AS margin
FROM worst LEFT JOIN replies USING (train_set, test_set, split_no, row_id)
