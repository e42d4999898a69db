WITH runs AS (
    SELECT model, train_set, test_set, split_no, sqrt(avg(pow(y_exp - y_pred, 2))) AS rmse
    FROM prediction_log
    WHERE isfinite(y_exp) AND isfinite(y_pred)
    GROUP BY ALL
),
shown AS (
    SELECT *, CASE WHEN model = 'MLP_ext' THEN rmse END AS mlp, CASE WHEN model = 'RF' THEN rmse END AS rf
    FROM runs
    WHERE model IN ('MLP_ext', 'RF')
)
SELECT train_set, test_set, train_set || ' → ' || test_set AS label,
    (row_number() OVER (ORDER BY train_set DESC, test_set DESC))::INT AS place,
    avg(mlp) AS mlp_mean, stddev_samp(mlp) AS mlp_std, count(mlp) AS mlp_runs,
    avg(rf) AS rf_mean, stddev_samp(rf) AS rf_std, count(rf) AS rf_runs
FROM shown
GROUP BY train_set, test_set
