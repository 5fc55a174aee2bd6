WITH variables AS (
    SELECT row_id, column_name, value FROM {column_values}
    UNION ALL
    SELECT row_id, 'volatility_spike',
        coalesce(future_volatility >= quantile_cont(future_volatility, 0.95) OVER (), false)::INT
    FROM {ordered_rows}
    UNION ALL
    SELECT NULL, unnest([column_name, 'volatility_spike']), NULL FROM {column_names}
)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS n_pairs,
    nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM variables a JOIN variables b ON a.row_id IS NOT DISTINCT FROM b.row_id
GROUP BY ALL
