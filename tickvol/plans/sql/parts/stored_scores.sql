-- The relation inputs(id, the seven features) with the probability of every stored model.
WITH RECURSIVE vectors AS (
    SELECT id, list_transform([
        midprice_returns, bid_ask_spread, trade_intensity, order_book_imbalance,
        rolling_std_returns, rolling_mean_spread, rolling_mean_imbalance
    ], lambda v: if(isfinite(v), v, 0)) AS x
    FROM inputs
), tree_nodes AS (
    SELECT model_name, unnest(nodes, recursive := true) FROM model_artifacts
), walk AS (
    SELECT id, model_name, tree_no, node_no FROM vectors, tree_nodes WHERE node_no = 0
    UNION ALL
    SELECT id, model_name, tree_no, if(x[feature_no + 1] < cut, left_no, right_no)
    FROM walk JOIN tree_nodes USING (model_name, tree_no, node_no) JOIN vectors USING (id)
    WHERE leaf IS NULL
), leaves AS (
    SELECT id, model_name, sum(leaf ORDER BY tree_no) AS leaf_sum
    FROM walk JOIN tree_nodes USING (model_name, tree_no, node_no)
    WHERE leaf IS NOT NULL GROUP BY ALL
), raw AS (
    SELECT *, (x[5] - z_mean) / (z_std + 1e-8) AS z, 1 / (1 + exp(-CASE model_name
        WHEN 'baseline' THEN z - 2
        WHEN 'logistic' THEN intercept + list_dot_product(x, coefficients)
        ELSE intercept + leaf_sum END)) AS p
    FROM vectors CROSS JOIN model_artifacts LEFT JOIN leaves USING (id, model_name)
)
SELECT inputs.*, model_name, optimal_threshold, z, x[5] >= z_threshold AS rule_fires,
    if(model_name = 'boosted_calibrated', 1 / (1 + exp(platt_a * p + platt_b)), p) AS probability
FROM inputs JOIN raw USING (id)
