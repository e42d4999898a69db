SELECT player_id, player_name, base_fgm, avg(base_fgm) OVER () AS mean_fgm
FROM players
WHERE isfinite(base_fgm)
QUALIFY base_fgm > mean_fgm
