WITH trials AS (
    SELECT *, list_min(list_filter(val_curve, lambda loss: isfinite(loss))) AS best_val_mse FROM sweep_trials
)
SELECT sweep_id, n_features, hidden, dropout, lr, weight_decay
FROM trials
WHERE best_val_mse IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sweep_id ORDER BY best_val_mse, trial_id) = 1
