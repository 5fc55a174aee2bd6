WITH RECURSIVE labelled AS {labelled_rows},
shares(split_name, share) AS (
    VALUES ('train', 0.7000000000000001e0), ('val', 0.1e0), ('test', 0.19999999999999996e0)
), wanted AS (
    SELECT split_name, sum(sum(label)) OVER () AS supply,
        greatest(1, count(row_id) // 100) AS minimum,
        greatest(floor(supply * share), minimum) AS spikes
    FROM shares LEFT JOIN labelled USING (split_name) GROUP BY split_name, share
), targets AS (
    SELECT split_name,
        greatest(minimum, floor(spikes * least(1, supply / sum(spikes) OVER ()))) AS target
    FROM wanted
), transfers(step, receiver, donor, preference, direction) AS (
    VALUES (0, 'val', 'train', 1, -1), (0, 'val', 'test', 2, 1),
        (1, 'test', 'train', 1, -1), (2, 'test', 'val', 1, -1)
), moved(step, row_id, place, label, split_name) AS (
    SELECT 0, row_id, place, label, split_name FROM labelled
    UNION ALL (
        WITH surplus AS (
            SELECT split_name, coalesce(sum(label), 0) - target AS surplus
            FROM targets LEFT JOIN moved USING (split_name) GROUP BY split_name, target
        ), transfer AS (
            SELECT transfers.*, -r.surplus AS shortfall
            FROM transfers
            JOIN surplus r ON r.split_name = receiver AND r.surplus < 0
            JOIN surplus d ON d.split_name = donor AND d.surplus > 0
            QUALIFY preference = min(preference) OVER (PARTITION BY step)
        ), queued AS (
            SELECT *, row_number() OVER (
                    PARTITION BY split_name, label ORDER BY if(label = 1, direction, 1) * place
                ) AS turn,
                split_name = donor AND label = 1 AND turn <= shortfall AS is_given
            FROM moved LEFT JOIN transfer USING (step) WHERE step < 3
        )
        SELECT step + 1, row_id, place, label,
            CASE WHEN is_given THEN receiver
                 WHEN split_name = receiver AND label = 0
                     AND turn <= count(*) FILTER (is_given) OVER () THEN donor
                 ELSE split_name END
        FROM queued
    )
), final AS (
    SELECT row_id, moved.split_name, future_volatility,
        quantile_cont(future_volatility, 0.95) FILTER (moved.split_name = 'train') OVER () AS tau
    FROM moved JOIN labelled USING (row_id) WHERE step = 3
)
SELECT row_id, split_name, coalesce(future_volatility >= tau, false)::INT AS label, tau FROM final
