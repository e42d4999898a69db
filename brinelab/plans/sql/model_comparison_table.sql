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
        max(text) FILTER (name = 'model') AS model,
        max(number) FILTER (name = 'test_rmse') AS test_rmse,
        max(number) FILTER (name = 'test_r2') AS test_r2,
        max(number) FILTER (name = 'train_rmse') AS train_rmse,
        max(number) FILTER (name = 'train_r2') AS train_r2,
        max(number) FILTER (name = 'max_depth') AS max_depth,
        max(number) FILTER (name = 'n_estimators') AS n_estimators
    FROM cells
    GROUP BY ALL
)
SELECT file_id, entry::INT AS entry, study_id, model, test_rmse, test_r2, train_rmse, train_r2, max_depth, n_estimators
FROM records
WHERE kind = 'metrics'
