SELECT site_id, date, total_alerts AS alerts_last_24h, critical_alerts AS critical_alerts_last_24h,
       CASE WHEN site_id IS NULL THEN 'NORMAL'
            WHEN 2 * critical_alerts * count(*) OVER site > 3 * sum(critical_alerts) OVER site
            THEN 'HIGH'
            WHEN 10 * total_alerts * count(*) OVER site > 13 * sum(total_alerts) OVER site
            THEN 'MEDIUM'
            ELSE 'NORMAL' END AS anomaly_level
FROM daily_view
WINDOW site AS (PARTITION BY site_id)
QUALIFY date = max(date) OVER ()
