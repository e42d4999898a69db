WITH errors AS (
    SELECT *, y_exp - y_pred AS residual, abs(y_exp - y_pred) AS abs_error
    FROM prediction_log
    WHERE isfinite(y_exp) AND isfinite(y_pred)
),
bounded AS (
    SELECT *, coalesce(nullif(round(quantile_cont(abs_error, 0.99) OVER (), 9), 0), 0.5) AS reach FROM errors
),
counts AS (
    SELECT model, least(floor((residual + reach) * 59 / (2 * reach)), 58) AS bin, count(*) AS n_rows
    FROM bounded
    WHERE abs_error <= reach
    GROUP BY ALL
),
bins AS (
    SELECT *, unnest(range(59))::INT AS bin FROM (SELECT DISTINCT model, reach FROM bounded)
)
SELECT model, bins.bin, -reach + bins.bin * 2 * reach / 59 AS lo, -reach + (bins.bin + 1) * 2 * reach / 59 AS hi,
    coalesce(n_rows, 0) AS n_rows
FROM bins LEFT JOIN counts USING (model, bin)
