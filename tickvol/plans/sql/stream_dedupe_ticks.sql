SELECT *
FROM {punctual_ticks}
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id, ts, sequence_num ORDER BY received_at, tick_id
)
