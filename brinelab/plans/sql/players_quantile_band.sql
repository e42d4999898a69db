SELECT player_id, base_fgm, quantile_cont(base_fgm, 0.05) OVER () AS lo, quantile_cont(base_fgm, 0.95) OVER () AS hi
FROM players
WHERE isfinite(base_fgm)
QUALIFY base_fgm BETWEEN round(lo, 12) AND round(hi, 12)
