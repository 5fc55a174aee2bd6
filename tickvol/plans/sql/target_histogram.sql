WITH targets AS (
    SELECT split_name, future_volatility AS v FROM {ordered_rows} WHERE v IS NOT NULL
), bins AS (
    SELECT split_name, if(min(v) = max(v), 0.5, 0) AS margin, min(v) - margin AS lo,
        (max(v) + margin - lo) / 50 AS width, count(*) AS total, unnest(range(50))::INT AS bin_no
    FROM targets GROUP BY split_name
)
SELECT split_name, bin_no, lo + bin_no * width AS bin_low, bin_low + width AS bin_high,
    count(*) FILTER (least(floor((v - lo) / width), 49) = bin_no) AS n_values,
    n_values / (total * width) AS density
FROM bins JOIN targets USING (split_name)
GROUP BY split_name, bin_no, lo, width, total
