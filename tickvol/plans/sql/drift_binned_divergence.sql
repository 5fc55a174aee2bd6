WITH observed AS (SELECT *, split_name AS period FROM {column_values} WHERE split_name = 'test')
SELECT column_name, sum(psi_term) AS psi,
    sum(if(p = 0, 0, p * ln(2 * p / (p + q))) + if(q = 0, 0, q * ln(2 * q / (p + q)))) / 2
        AS js_divergence
FROM {column_names} LEFT JOIN {decile_shares} USING (column_name)
GROUP BY column_name
