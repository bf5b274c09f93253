WITH RECURSIVE passes(device_id, value_count, done, remaining) AS (
    SELECT device_id, count(*), 0, list(temperature_c)
    FROM repaired
    WHERE device_id IS NOT NULL AND temperature_c IS NOT NULL
    GROUP BY device_id
    UNION ALL
    SELECT device_id, value_count, done + 1,
           [value FOR value IN remaining IF abs(value - mean) <= 3 * spread + 1e-9] AS survivors
    FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_pop(remaining) AS spread FROM passes)
    WHERE done < 10 AND len(survivors) < len(remaining)
)
SELECT device_id, value_count, len(remaining) AS kept_count, done AS rounds,
       list_avg(remaining) AS baseline_c, list_stddev_pop(remaining) AS spread_c
FROM passes
QUALIFY done = max(done) OVER (PARTITION BY device_id)
