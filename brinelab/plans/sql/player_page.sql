SELECT player_id, player_name, team, row_number() OVER (ORDER BY player_id) AS place
FROM players
QUALIFY place BETWEEN 51 AND 100
