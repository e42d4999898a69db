WITH planned AS (
    SELECT *
    FROM (SELECT DISTINCT sweep_id FROM sweep_trials),
        (SELECT unnest([7, 11]) AS n_features),
        (SELECT unnest([[32, 16], [64, 32], [128, 64], [64, 32, 16], [256, 128], [64, 32, 16, 8]]) AS hidden),
        (SELECT unnest([0, 0.1, 0.2, 0.4]::DOUBLE[]) AS dropout),
        (SELECT unnest([0.002, 0.001, 0.0005]::DOUBLE[]) AS lr),
        (SELECT unnest([0, 0.00001, 0.0001, 0.001]::DOUBLE[]) AS weight_decay)
)
SELECT sweep_id, n_features, '(' || array_to_string(hidden, ', ') || ')' AS hidden_label, dropout, lr, weight_decay,
    count(trial_id) AS attempts
FROM planned LEFT JOIN sweep_trials USING (sweep_id, n_features, hidden, dropout, lr, weight_decay)
GROUP BY ALL
HAVING count(*) FILTER (isfinite(test_rmse)) = 0
