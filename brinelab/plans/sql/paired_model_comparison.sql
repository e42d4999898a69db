WITH runs AS (
    SELECT model, train_set, test_set, split_no, sqrt(avg(pow(y_exp - y_pred, 2))) AS rmse
    FROM prediction_log
    WHERE isfinite(y_exp) AND isfinite(y_pred)
    GROUP BY ALL
), paired AS (
    SELECT rival.model, train_set, test_set, round(rival.rmse - forest.rmse, 12) AS delta
    FROM runs AS rival JOIN runs AS forest USING (train_set, test_set, split_no)
    WHERE forest.model = 'RF' AND rival.model != 'RF'
), summary AS (
    SELECT model, train_set, test_set, count(*) AS n_splits, count(*) FILTER (delta < 0) AS n_wins,
        avg(delta) AS mean_delta, sqrt(var_samp(delta) * (1 / count(*) + 1 / 9)) AS std_error
    FROM paired
    GROUP BY model, train_set, test_set
)
SELECT *, mean_delta / nullif(std_error, 0) AS t_value FROM summary
