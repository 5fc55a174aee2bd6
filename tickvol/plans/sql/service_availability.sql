WITH scrapes AS (
    SELECT DISTINCT instance_name, ts, (ts AT TIME ZONE 'UTC')::DATE AS scrape_day, up = 1 AS is_up
    FROM metric_scrapes
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY instance_name, scrape_day ORDER BY ts)
        - row_number() OVER (PARTITION BY instance_name, scrape_day, is_up ORDER BY ts) AS stretch
    FROM scrapes
), stretches AS (
    SELECT instance_name, scrape_day, is_up, stretch, count(*) AS n FROM numbered GROUP BY ALL
)
SELECT instance_name, scrape_day, sum(n)::BIGINT AS n_scrapes, sum(if(is_up, n, 0))::BIGINT AS n_up,
    n_up / n_scrapes AS availability, 1000 * n_up >= 999 * n_scrapes AS slo_met,
    count(*) FILTER (NOT is_up) AS n_outages, max(if(is_up, 0, n)) AS longest_outage
FROM stretches
GROUP BY instance_name, scrape_day
