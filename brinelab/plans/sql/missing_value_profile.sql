WITH gaps AS (
    UNPIVOT (
        SELECT 'passengers' AS table_name, COLUMNS(* EXCLUDE (age, fare)) IS NULL,
            isfinite(COLUMNS(['age', 'fare'])) IS NOT TRUE
        FROM passengers
    ) ON COLUMNS(* EXCLUDE table_name)
    UNION ALL
    UNPIVOT (
        SELECT 'wide_compounds' AS table_name, COLUMNS(* EXCLUDE solubility) IS NULL,
            isfinite(solubility) IS NOT TRUE AS solubility
        FROM wide_compounds
    ) ON COLUMNS(* EXCLUDE table_name)
    UNION ALL
    UNPIVOT (
        SELECT 'descriptors' AS table_name, dataset IS NULL AS dataset, isfinite(COLUMNS(* EXCLUDE dataset)) IS NOT TRUE
        FROM descriptors
    ) ON COLUMNS(* EXCLUDE table_name)
)
SELECT table_name, name AS column_name, count(*) AS n_rows, count(*) FILTER (value) AS n_missing
FROM gaps
GROUP BY ALL
