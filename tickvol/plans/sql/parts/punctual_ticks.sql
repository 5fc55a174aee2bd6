FROM ticks WHERE received_at <= ts + INTERVAL 10 SECOND
