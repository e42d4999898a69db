WITH medians AS (
    SELECT pclass, sex, median(age) AS usual_age FROM passengers WHERE isfinite(age) GROUP BY ALL
),
usual_port AS (
    SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, embarked LIMIT 1
),
titled AS (
    SELECT *, nullif(regexp_extract(full_name, ' ([A-Za-z]+)[.]', 1), '') AS title FROM passengers
)
SELECT passenger_id, survived, pclass, full_name, sex, CASE WHEN isfinite(age) THEN age ELSE usual_age END AS age,
    sib_sp, parch, ticket, fare, coalesce(embarked, (FROM usual_port)) AS embarked,
    (coalesce(cabin, '') = '')::INT AS cabin_missing,
    CASE WHEN title IN ('Lady', 'Countess', 'Capt', 'Col', 'Don', 'Dr', 'Major', 'Rev', 'Sir', 'Jonkheer', 'Dona')
        THEN 'Rare' ELSE title END AS title
FROM titled LEFT JOIN medians USING (pclass, sex)
