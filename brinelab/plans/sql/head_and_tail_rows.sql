WITH placed AS (
    SELECT row_number() OVER (ORDER BY player_id) AS place, player_id, player_name, team FROM players
)
SELECT 'head' AS section, * FROM placed WHERE place <= 5
UNION ALL
SELECT 'tail', * FROM placed WHERE place > (SELECT count(*) - 5 FROM players)
