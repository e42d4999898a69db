SELECT (coalesce(cabin, '') = '')::INT AS cabin_missing, count(*) AS n_rows, avg(survived) AS survival_rate
FROM passengers
GROUP BY ALL
