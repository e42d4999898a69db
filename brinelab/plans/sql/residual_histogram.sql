WITH errors AS (
    SELECT *, y_exp - y_pred AS residual, abs(y_exp - y_pred) AS abs_error
    FROM prediction_log
    WHERE isfinite(y_exp) AND isfinite(y_pred)
),
ranges AS (
    SELECT model, 0.5 * (min(residual) = max(residual))::INT AS pad,
        min(residual) - pad AS a, max(residual) + pad AS b
    FROM errors
    GROUP BY model
),
counts AS (
    SELECT model, least(floor((residual - a) * 30 / (b - a)), 29)::INT AS bin, count(*) AS n_rows
    FROM errors JOIN ranges USING (model)
    GROUP BY ALL
)
SELECT model, bin, a + bin * (b - a) / 30 AS lo, a + (bin + 1) * (b - a) / 30 AS hi, coalesce(n_rows, 0) AS n_rows
FROM (SELECT *, unnest(range(30))::INT AS bin FROM ranges) LEFT JOIN counts USING (model, bin)
