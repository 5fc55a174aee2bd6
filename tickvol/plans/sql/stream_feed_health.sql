SELECT time_bucket(INTERVAL 1 MINUTE, m.received_at) AS minute_start,
    count(*) AS n_messages, count(*) / 60 AS messages_per_s,
    count(t.ts) AS n_ticks, count(q.reason) AS n_faulty,
    n_messages - n_ticks - n_faulty AS n_other,
    count(*) FILTER (m.received_at > t.ts + INTERVAL 10 SECOND) AS n_late
FROM feed_messages m
LEFT JOIN {parse_ticks} t USING (message_id)
LEFT JOIN {quarantine_messages} q USING (message_id)
GROUP BY minute_start
