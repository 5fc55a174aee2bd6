-- Feature rows without NaN and infinities, with their place among all n and their time split.
SELECT row_id, ts, product_id,
    if(isfinite(COLUMNS(* EXCLUDE (row_id, ts, product_id))),
        COLUMNS(* EXCLUDE (row_id, ts, product_id)), NULL),
    row_number() OVER (ORDER BY ts, row_id) AS place, count(*) OVER () AS n,
    CASE WHEN place <= 7 * n // 10 THEN 'train'
         WHEN place <= 7 * n // 10 + n // 10 THEN 'val'
         ELSE 'test' END AS split_name
FROM feature_rows
