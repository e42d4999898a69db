WITH runs AS (
    SELECT model, train_set, test_set, split_no, sqrt(avg(pow(y_exp - y_pred, 2))) AS rmse
    FROM prediction_log
    WHERE isfinite(y_exp) AND isfinite(y_pred)
    GROUP BY ALL
),
models AS (
    SELECT model, list_position(['MLP_ext', 'MLP_base', 'RF'], model) AS position,
        count(*) AS n_runs, avg(rmse) AS rmse_mean, stddev_samp(rmse) AS rmse_std
    FROM runs
    GROUP BY model
)
SELECT model, (row_number() OVER (ORDER BY position NULLS LAST, model))::INT AS place,
    coalesce(['MLP (Expanded)', 'MLP (Base)', 'Random Forest (Tuned)'][position], model) AS display_name,
    n_runs, rmse_mean, rmse_std, concat(printf('%.3f', rmse_mean), printf(' (±%.3f)', rmse_std)) AS label
FROM models
