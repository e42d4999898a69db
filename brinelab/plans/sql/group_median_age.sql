SELECT pclass, sex, count(*) AS n_rows, count(*) FILTER (isfinite(age)) AS n_known,
    median(age) FILTER (isfinite(age)) AS median_age
FROM passengers
WHERE pclass IS NOT NULL AND sex IS NOT NULL
GROUP BY ALL
