WITH hits AS (
    SELECT * FROM players WHERE base_pts = 28.9
)
SELECT player_id, player_name, team, player_id = (SELECT min(player_id) FROM hits) AS first_hit
FROM players
WHERE player_name IN (SELECT player_name FROM hits)
