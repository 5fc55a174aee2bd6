FROM (VALUES
    (1, '0.001', 0e0, 0.001e0), (2, '0.005', 0.001, 0.005), (3, '0.01', 0.005, 0.01),
    (4, '0.05', 0.01, 0.05), (5, '0.1', 0.05, 0.1), (6, '0.5', 0.1, 0.5), (7, '1.0', 0.5, 1),
    (8, '2.0', 1, 2), (9, '+Inf', 2, 'inf'::DOUBLE)
) buckets(bucket, upper_bound, low, high)
