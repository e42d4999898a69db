WITH shuffled AS (
    SELECT *, row_number() OVER (ORDER BY md5('42:split:' || row_id), row_id) AS place, count(*) OVER () AS n
    FROM descriptors
    WHERE isfinite(COLUMNS(* EXCLUDE (row_id, dataset, structure_id, baseline_log_s, isotope_share)))
),
sides AS (
    SELECT *,
        CASE
            WHEN place <= ceil(n / 10) THEN 'test' WHEN place <= ceil(n / 5) THEN 'validation' ELSE 'train'
        END AS split
    FROM shuffled
),
cells AS (
    SELECT *, CASE WHEN split = 'train' THEN x END AS fitted
    FROM sides UNPIVOT (
        x FOR feature IN (molwt, logp, tpsa, rotb, aroprop, hbd, hba, ring_count, fraction_csp3, heavy_atoms, bertz_ct)
    )
),
scores AS (
    SELECT row_id, split, log_s, feature, (x - avg(fitted) OVER own)
        / CASE WHEN min(fitted) OVER own < max(fitted) OVER own THEN stddev_pop(fitted) OVER own ELSE 1 END AS z
    FROM cells
    WINDOW own AS (PARTITION BY feature)
)
SELECT * FROM scores PIVOT (
    max(z) FOR feature IN (
        'molwt', 'logp', 'tpsa', 'rotb', 'aroprop', 'hbd', 'hba', 'ring_count', 'fraction_csp3', 'heavy_atoms',
        'bertz_ct'
    )
)
