WITH source_ticks AS (SELECT * RENAME (message_id AS tick_id) FROM {parse_ticks})
SELECT * RENAME (tick_id AS message_id) FROM {tick_training_set}
