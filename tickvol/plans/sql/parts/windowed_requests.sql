SELECT *, minute_start - to_minutes(age) AS window_start FROM {requests}, range(5) ages(age)
