WITH bodies AS (
    SELECT request_id, model_var,
        CASE WHEN json_valid(request_body) THEN json_extract(request_body, '$.rows[*]') END AS items
    FROM {requests}
), elements AS (
    SELECT *, unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS row_no FROM bodies
), inputs AS (
    SELECT [request_id, row_no] AS id, request_id, row_no,
        if(model_var = 'logistic', 'baseline', 'ml') AS model_variant,
        try_cast(item ->> '$.n' AS DOUBLE) AS n,
        try_cast(item ->> '$.ret_mean' AS DOUBLE) AS midprice_returns,
        try_cast(item ->> '$.ret_std' AS DOUBLE) AS rolling_std_returns,
        greatest(0.0001, 0.02 * abs(midprice_returns)) AS bid_ask_spread,
        bid_ask_spread AS rolling_mean_spread, greatest(n, 0) / 60 AS trade_intensity,
        0 AS order_book_imbalance, 0 AS rolling_mean_imbalance
    FROM elements
    QUALIFY bool_and(
        (isfinite(midprice_returns + rolling_std_returns + n) AND n = floor(n)) IS TRUE
    ) OVER (PARTITION BY request_id)
)
SELECT request_id, row_no, bid_ask_spread, trade_intensity, model_variant, probability AS score
FROM {stored_scores}
WHERE model_name = if(model_variant = 'ml', 'boosted', 'logistic')
