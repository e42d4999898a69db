WITH lines AS (
    SELECT DISTINCT file_id, line_no, line_text,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
            regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1),
            lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        ) END AS fields
    FROM upload_lines
),
header_names AS (
    SELECT file_id, list_transform(fields, lambda name: trim(name, ' ')) AS names FROM lines WHERE line_no = 1
),
picked AS (
    SELECT *, list_position(names, 'SMILES') AS smiles_at,
        least(list_position(names, 'Solubility'), list_position(names, 'measured log(solubility:mol/L)')) AS value_at,
        trim(fields[value_at], ' ') AS text
    FROM lines LEFT JOIN header_names USING (file_id)
    WHERE line_no > 1 AND line_text != ''
),
judged AS (
    SELECT *,
        CASE WHEN regexp_full_match(text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number,
        CASE
            WHEN smiles_at IS NULL OR value_at IS NULL THEN 'bad_header'
            WHEN fields IS NULL OR len(fields) != len(names) THEN 'malformed'
            WHEN text != '' AND number IS NULL THEN 'bad_number'
            ELSE 'ok'
        END AS status
    FROM picked
)
SELECT file_id, line_no, status, CASE WHEN status = 'ok' THEN nullif(fields[smiles_at], '') END AS smiles,
    CASE WHEN status = 'ok' THEN number END AS log_s
FROM judged
