SELECT model, epoch, count(*) AS n_rows,
    avg(train_mse) FILTER (isfinite(train_mse)) AS train_mean,
    coalesce(stddev_samp(train_mse) FILTER (isfinite(train_mse)), 0) AS train_std,
    avg(val_mse) FILTER (isfinite(val_mse)) AS val_mean,
    coalesce(stddev_samp(val_mse) FILTER (isfinite(val_mse)), 0) AS val_std
FROM loss_curves
GROUP BY ALL
