SELECT model, train_set, test_set, split_no, row_id, log_id, logged_at,
    CASE WHEN isfinite(y_exp) THEN y_exp END AS y_exp, CASE WHEN isfinite(y_pred) THEN y_pred END AS y_pred
FROM prediction_log
QUALIFY row_number() OVER (
    PARTITION BY model, train_set, test_set, split_no, row_id ORDER BY logged_at DESC, log_id DESC
) = 1
