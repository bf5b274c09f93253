WITH compared AS (
    SELECT *,
           if(site_id IS NULL, NULL, count(*) OVER site) AS days,
           sum(total_events) OVER site / days AS usual_events,
           sum(total_alerts) OVER site / days AS usual_alerts,
           coalesce(100 * (total_alerts / nullif(usual_alerts, 0) - 1), 0) AS spike,
           2 * critical_alerts * days > 3 * sum(critical_alerts) OVER site AS is_high,
           10 * total_alerts * days > 13 * sum(total_alerts) OVER site AS is_medium
    FROM daily_view
    WINDOW site AS (PARTITION BY site_id)
    QUALIFY date = max(date) OVER ()
)
SELECT site_id, site_name, total_events AS events_last_24h, total_alerts AS alerts_last_24h,
       critical_alerts AS critical_alerts_last_24h,
       round(usual_events + 1e-9, 1) AS avg_daily_events_7d,
       round(usual_alerts + 1e-9, 1) AS avg_daily_alerts_7d,
       round(spike + sign(spike) * 1e-9, 1) AS alert_spike_pct,
       avg_battery_pct AS avg_battery_last_24h,
       if(is_high, 'HIGH', if(is_medium, 'MEDIUM', 'NORMAL')) AS anomaly_level
FROM compared
