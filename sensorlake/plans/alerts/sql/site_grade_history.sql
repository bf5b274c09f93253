SELECT today.date, today.site_id, today.total_alerts, today.critical_alerts,
       count(past.date)::INTEGER AS baseline_days,
       avg(past.total_alerts) AS avg_alerts_7d,
       avg(past.critical_alerts) AS avg_critical_7d,
       if(2 * today.critical_alerts * baseline_days > 3 * sum(past.critical_alerts), 'HIGH',
          if(10 * today.total_alerts * baseline_days > 13 * sum(past.total_alerts), 'MEDIUM',
             'NORMAL')) AS anomaly_level
FROM daily_view today
LEFT JOIN daily_view past ON past.site_id = today.site_id AND today.date - past.date BETWEEN 1 AND 7
WHERE today.site_id IS NOT NULL
GROUP BY today.date, today.site_id, today.total_alerts, today.critical_alerts
