WITH registered AS (
    SELECT device_id, site_id, count(*) OVER (PARTITION BY site_id) AS device_count
    FROM clean_devices
    WHERE device_id IS NOT NULL AND site_id IS NOT NULL
),
moments AS (
    SELECT *, offline AND NOT lag(offline, 1, false) OVER device AS starts_outage,
           coalesce(lead(event_ts) OVER device, (SELECT max(event_ts) FROM repaired)) AS next_ts
    FROM (SELECT device_id, event_date, event_ts,
                 count(*) FILTER (alert_type = 'offline') > 0 AS offline
          FROM repaired GROUP BY ALL)
    JOIN registered USING (device_id)
    WINDOW device AS (PARTITION BY device_id ORDER BY event_ts)
),
overlap AS (
    SELECT *, if(offline, date_diff('second', greatest(event_ts, date), least(next_ts, date + 1)), 0)
               AS seconds
    FROM (SELECT *, event_date + unnest(range(1 + if(offline, next_ts::DATE - event_date, 0)))::INT
                    AS date
          FROM moments)
)
SELECT *, 1 - offline_seconds / (device_count * 86400) AS availability
FROM (SELECT date, site_id, device_count,
             count(*) FILTER (starts_outage AND event_date = date) AS outages_started,
             sum(seconds)::BIGINT AS offline_seconds
      FROM overlap GROUP BY date, site_id, device_count)
