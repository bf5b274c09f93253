WITH hours AS (
    SELECT site_id, unnest(range(24))::INTEGER AS event_hour
    FROM (SELECT DISTINCT site_id FROM repaired WHERE site_id IS NOT NULL)
)
SELECT site_id, event_hour,
       count(event_ts) AS event_count,
       count(*) FILTER (alert_flag) AS alert_count,
       event_count / sum(event_count) OVER (PARTITION BY site_id) AS event_share,
       avg(temperature_c) AS avg_temperature_c,
       row_number() OVER (PARTITION BY site_id ORDER BY event_count DESC, event_hour) = 1 AS is_peak
FROM hours LEFT JOIN repaired USING (site_id, event_hour)
GROUP BY site_id, event_hour
