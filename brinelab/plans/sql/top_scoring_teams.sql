SELECT team, max(base_pts) AS max_pts, (row_number() OVER (ORDER BY max(base_pts) DESC, team))::INT AS place
FROM players
WHERE team IS NOT NULL AND isfinite(base_pts)
GROUP BY team
QUALIFY place <= 5
