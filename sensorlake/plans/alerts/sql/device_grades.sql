WITH totals AS (
    SELECT device_id,
           count(DISTINCT event_date) AS days,
           count(*) FILTER (alert_flag) AS all_alerts,
           count(*) FILTER (critical) AS all_critical,
           count(*) FILTER (is_latest) AS events_last_day,
           count(*) FILTER (is_latest AND alert_flag) AS alerts_last_day,
           count(*) FILTER (is_latest AND critical) AS critical_last_day
    FROM (SELECT *, event_date = max(event_date) OVER () AS is_latest FROM repaired)
    GROUP BY device_id
)
SELECT device_id, events_last_day, alerts_last_day, critical_last_day,
       all_alerts / days AS avg_daily_alerts,
       all_critical / days AS avg_daily_critical,
       if(all_alerts = 0, 0, 100 * (alerts_last_day / avg_daily_alerts - 1)) AS alert_spike_pct,
       if(2 * critical_last_day * days > 3 * all_critical, 'HIGH',
          if(10 * alerts_last_day * days > 13 * all_alerts, 'MEDIUM', 'NORMAL')) AS anomaly_level
FROM totals
WHERE device_id IS NOT NULL AND events_last_day > 0
