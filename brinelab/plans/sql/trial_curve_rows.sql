WITH epochs AS (
    SELECT *, unnest(generate_series(1, greatest(len(train_curve), len(val_curve), 0)))::INT AS epoch FROM sweep_trials
)
SELECT trial_id, epoch,
    CASE WHEN isfinite(train_curve[epoch]) THEN train_curve[epoch] END AS train_mse,
    CASE WHEN isfinite(val_curve[epoch]) THEN val_curve[epoch] END AS val_mse
FROM epochs
