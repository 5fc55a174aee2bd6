WITH versions AS (
    SELECT *, true AS is_live FROM {stream_rolling_features}
    UNION ALL
    SELECT *, false FROM {rolling_features}
), cells AS (
    SELECT product_id, tick_id, bool_or(is_live) AS in_live, bool_or(NOT is_live) AS in_replay,
        max(value) FILTER (is_live) AS a, max(value) FILTER (NOT is_live) AS b
    FROM versions UNPIVOT INCLUDE NULLS (value FOR feature IN (
        COLUMNS(* EXCLUDE (tick_id, ts, product_id, midprice, is_live))
    ))
    GROUP BY product_id, tick_id, feature
)
SELECT product_id,
    count(DISTINCT tick_id) FILTER (in_live) AS n_live,
    count(DISTINCT tick_id) FILTER (in_replay) AS n_replayed,
    count(DISTINCT tick_id) FILTER (NOT in_replay) AS n_only_live,
    count(DISTINCT tick_id) FILTER (NOT in_live) AS n_only_replayed,
    count(DISTINCT tick_id) FILTER (
        in_live AND in_replay AND coalesce(abs(a - b) > 1e-9 * abs(b) + 1e-15, a IS DISTINCT FROM b)
    ) AS n_different
FROM cells
GROUP BY product_id
