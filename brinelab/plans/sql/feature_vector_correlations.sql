WITH usual AS (
    SELECT len(embedding) AS width FROM embeddings WHERE len(embedding) > 0
    GROUP BY ALL ORDER BY count(*) DESC, width DESC LIMIT 1
),
used AS (
    SELECT embedding FROM embeddings, usual
    WHERE len(embedding) = width AND len([x FOR x IN embedding IF isfinite(x)]) = width
),
features AS (
    SELECT unnest(range(width))::int AS position FROM usual
),
cells AS (
    SELECT a.position AS feature_a, b.position AS feature_b,
        embedding[a.position + 1]::double AS x, embedding[b.position + 1]::double AS y
    FROM features a CROSS JOIN features b LEFT JOIN used ON true
),
pairs AS (
    SELECT feature_a, feature_b, count(x) AS n_rows,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
    FROM cells GROUP BY ALL
)
SELECT *, coalesce(feature_a < feature_b AND abs(r) > 0.9, false) AS collinear FROM pairs
