WITH RECURSIVE nodes AS (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true) FROM saved_trees
),
cells AS (
    SELECT row_id, feature, x
    FROM descriptors UNPIVOT (x FOR feature IN (molwt, logp, tpsa, rotb, aroprop, hba, bertz_ct))
    WHERE isfinite(x)
),
walks AS (
    SELECT row_id, tree_id, 0 AS node FROM (SELECT row_id FROM cells GROUP BY 1 HAVING count(*) = 7), saved_trees
    UNION ALL
    SELECT row_id, tree_id, CASE WHEN x <= threshold THEN low ELSE high END
    FROM walks JOIN nodes USING (tree_id, node) JOIN cells USING (row_id, feature)
),
predictions AS (
    SELECT row_id, avg(estimate) AS prediction
    FROM walks JOIN nodes USING (tree_id, node)
    WHERE feature IS NULL
    GROUP BY row_id
)
SELECT row_id, prediction, CASE WHEN isfinite(log_s) THEN log_s - prediction END AS residual, abs(residual) AS abs_error
FROM descriptors LEFT JOIN predictions USING (row_id)
