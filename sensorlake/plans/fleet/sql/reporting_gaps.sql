WITH steps AS (
    SELECT device_id, event_ts AS gap_start,
           lead(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts) AS next_ts,
           max(event_ts) OVER () AS latest_ts
    FROM repaired
)
SELECT device_id, gap_start, coalesce(next_ts, latest_ts) AS gap_end,
       date_diff('second', gap_start, gap_end) AS gap_seconds, next_ts IS NULL AS still_silent
FROM steps
WHERE device_id IS NOT NULL AND gap_seconds > 86400
