-- Per period, column and training decile: the share p of train and q of observed(period, ...).
WITH train AS (
    FROM {column_values} WHERE split_name = 'train'
), edges AS (
    SELECT column_name, list(value ORDER BY value) AS sorted, count(value) AS m FROM train GROUP BY 1
), bins AS (
    SELECT column_name, bin, m,
        if(bin = 0, '-inf'::DOUBLE, sorted[(bin * m + 9) // 10]) AS low,
        if(bin = 9, 'inf'::DOUBLE, sorted[((bin + 1) * m + 9) // 10]) AS high
    FROM edges, range(10) numbers(bin)
), expected AS (
    SELECT bins.*, count(*) FILTER (value > low AND value <= high) / nullif(max(m), 0) AS p
    FROM bins JOIN train USING (column_name) GROUP BY ALL
)
SELECT period, column_name, p, count(value) AS n_values,
    count(*) FILTER (value > low AND value <= high) / nullif(n_values, 0) AS q,
    CASE WHEN p + q IS NOT NULL THEN (greatest(q, 1e-4) - greatest(p, 1e-4))
        * ln(greatest(q, 1e-4) / greatest(p, 1e-4)) END AS psi_term
FROM expected JOIN observed USING (column_name)
GROUP BY period, column_name, bin, p
