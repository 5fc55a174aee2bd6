-- Compares the two sides of the relation sides(column_name, value, is_reference).
WITH steps AS (
    SELECT *, coalesce(lead(value) OVER ordered - value, 0) AS width, abs(
        count(value) FILTER (is_reference) OVER ordered
            / nullif(count(value) FILTER (is_reference) OVER whole, 0)
        - count(value) FILTER (NOT is_reference) OVER ordered
            / nullif(count(value) FILTER (NOT is_reference) OVER whole, 0)
    ) AS gap,
        -- Means are taken about a value of the column, which makes that of a constant exact.
        quantile_disc(value, 0.5) OVER whole AS origin
    FROM sides
    WINDOW whole AS (PARTITION BY column_name), ordered AS (whole ORDER BY value)
)
SELECT column_name,
    count(value) FILTER (is_reference) AS n_reference,
    count(value) FILTER (NOT is_reference) AS n_current,
    min(origin) + avg(value - origin) FILTER (is_reference) AS reference_mean,
    min(origin) + avg(value - origin) FILTER (NOT is_reference) AS current_mean,
    max(gap) AS ks_statistic, sum(gap * width) AS distance,
    if(count(DISTINCT value) FILTER (is_reference) > 1,
        distance / stddev_pop(value) FILTER (is_reference), NULL) AS drift_score,
    coalesce(drift_score >= 0.1, false) AS drifted
FROM steps
GROUP BY column_name
