WITH cells AS (
    SELECT row_id, feature, CASE WHEN isfinite(x) THEN x END AS x
    FROM descriptors UNPIVOT INCLUDE NULLS (
        x FOR feature IN (
            log_s, baseline_log_s, molwt, logp, tpsa, rotb, aroprop, hbd, hba, ring_count, fraction_csp3,
            heavy_atoms, bertz_ct, isotope_share
        )
    )
)
SELECT feature AS column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS maximum
FROM cells
GROUP BY ALL
