SELECT printf('%.3f', cpu_rate)::DOUBLE AS rate, sum(cpu_rate * (end_us - start_us)) / 1e6 AS cpu_seconds
FROM task_usage WHERE cpu_rate IS NOT NULL AND start_us < end_us AND end_us < 9223372036854775807 GROUP BY ALL
