WITH files AS (
    SELECT *, file_id = max(file_id) OVER (PARTITION BY study_id, kind) AS newest,
        list_filter(regexp_split_to_array(csv_text, '\r?\n'), lambda line: line != '') AS lines
    FROM study_reports
),
data_lines AS (
    SELECT *, string_split(lines[1], ',') AS header, unnest(range(1, len(lines))) AS entry FROM files
),
fields AS (
    SELECT file_id, study_id, kind, newest, entry, lower(trim(header[i], ' ')) AS name,
        first(nullif(trim(string_split(lines[entry + 1], ',')[i], ' '), '') ORDER BY i) AS text
    FROM data_lines, range(1, len(header) + 1) AS positions(i)
    GROUP BY ALL
),
cells AS (
    SELECT *,
        CASE WHEN regexp_full_match(text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number
    FROM fields
),
records AS (
    SELECT file_id, study_id, kind, newest, entry,
        max(text) FILTER (name = 'descriptor') AS descriptor,
        max(number) FILTER (name = 'gini_importance') AS gini_importance,
        max(number) FILTER (name = 'delta_rmse') AS delta_rmse,
        max(number) FILTER (name = 'delta_rmse_std') AS delta_rmse_std
    FROM cells
    GROUP BY ALL
),
latest AS (
    SELECT * FROM records
    WHERE newest AND descriptor IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id, descriptor ORDER BY entry DESC) = 1
)
SELECT study_id, descriptor, impurity.gini_importance, shuffled.delta_rmse, shuffled.delta_rmse_std,
    (row_number() OVER (PARTITION BY study_id ORDER BY shuffled.delta_rmse DESC NULLS LAST, descriptor))::INT AS place
FROM latest impurity JOIN latest shuffled USING (study_id, descriptor)
WHERE impurity.kind = 'forest_impurity' AND shuffled.kind = 'forest_permutation'
