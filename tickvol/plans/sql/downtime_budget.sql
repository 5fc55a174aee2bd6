WITH scrapes AS (
    SELECT DISTINCT instance_name, ts, up IS DISTINCT FROM 1 AS is_down,
        date_trunc('month', ts AT TIME ZONE 'UTC')::DATE AS month_start
    FROM metric_scrapes
), spending AS (
    SELECT *, 86400 * day(last_day(month_start)) / 1000 AS budget_s,
        5 * count(*) FILTER (is_down) OVER (PARTITION BY instance_name, month_start ORDER BY ts)
            AS spent
    FROM scrapes
)
SELECT instance_name, month_start, budget_s, 5 * count(*) FILTER (is_down) AS downtime_s,
    budget_s - downtime_s AS remaining_s, 1000 * avg(is_down::INT) AS burn_rate,
    min(ts) FILTER (spent > budget_s) AS exhausted_at
FROM spending
GROUP BY instance_name, month_start, budget_s
