WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY player_id) > 5 AS untouched FROM players
)
SELECT player_id, CASE WHEN untouched THEN player_name END AS player_name, team,
    CASE WHEN untouched AND isfinite(base_age) THEN base_age END AS base_age
FROM placed
