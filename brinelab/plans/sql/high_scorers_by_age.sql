WITH scorers AS (
    SELECT player_id, player_name, CASE WHEN isfinite(player_age) THEN player_age END AS player_age, base_fgm
    FROM players
    WHERE isfinite(base_fgm) AND base_fgm > 10
)
SELECT *, row_number() OVER (ORDER BY player_age DESC NULLS LAST, player_id) AS place FROM scorers
