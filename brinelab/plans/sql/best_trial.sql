WITH trials AS (
    SELECT *, list_min(list_filter(val_curve, lambda loss: isfinite(loss))) AS best_val_mse FROM sweep_trials
)
SELECT sweep_id, count(*) OVER (PARTITION BY sweep_id) AS n_trials, trial_id, n_features,
    concat('(', array_to_string(hidden, ', '), CASE WHEN len(hidden) = 1 THEN ',' END, ')') AS hidden_label,
    dropout, lr, weight_decay, best_val_mse, CASE WHEN isfinite(test_rmse) THEN test_rmse END AS test_rmse
FROM trials
WHERE best_val_mse IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sweep_id ORDER BY best_val_mse, trial_id) = 1
