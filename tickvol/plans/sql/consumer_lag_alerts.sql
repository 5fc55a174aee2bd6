WITH totals AS (
    SELECT consumer_group, topic, ts, sum(greatest(end_offset - committed_offset, 0))::BIGINT AS total
    FROM (SELECT DISTINCT * FROM consumer_offsets WHERE committed_offset IS NOT NULL)
    GROUP BY ALL
), numbered AS (
    SELECT *, max(ts) OVER (PARTITION BY consumer_group, topic) AS final_ts,
        row_number() OVER (PARTITION BY consumer_group, topic ORDER BY ts)
        - row_number() OVER (PARTITION BY consumer_group, topic, total > 1000 ORDER BY ts) AS period
    FROM totals
)
SELECT consumer_group, topic, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_readings,
    max(total) AS max_lag, max(ts) = max(final_ts) AS ongoing
FROM numbered
WHERE total > 1000
GROUP BY consumer_group, topic, period
