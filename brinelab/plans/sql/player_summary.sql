WITH cells AS (
    SELECT column_name, CASE WHEN isfinite(x) THEN x END AS x
    FROM players UNPIVOT INCLUDE NULLS (x FOR column_name IN (base_age, player_age, base_fgm, base_pts))
)
SELECT column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS maximum
FROM cells
GROUP BY ALL
