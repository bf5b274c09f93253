SELECT event_date, event_hour,
       count(*) AS row_count,
       count(DISTINCT site_id) AS site_count,
       count(*) FILTER (device_is_inactive) AS inactive_rows,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM repaired
GROUP BY ALL
