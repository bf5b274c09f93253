-- Shared steps: the dashboard's data sets. Halves are found in tenths, where they are exact.
kpi_cards AS (
    SELECT count(*) AS total_events,
           count(*) FILTER (alert_flag) AS total_alerts,
           round_even(round(1000 * total_alerts / nullif(total_events, 0), 8), 0) / 10
               AS alert_rate,
           count(DISTINCT device_id) AS unique_devices
    FROM repaired
),
top_devices AS (
    SELECT row_number() OVER (ORDER BY alert_count DESC, device_id)::INTEGER AS position,
           device_id, alert_count, device_type, site_id,
           format('{} ({})', device_id, coalesce(device_type, '?')) AS label
    FROM (SELECT device_id, count(*) AS alert_count FROM repaired WHERE alert_flag GROUP BY ALL)
    LEFT JOIN clean_devices USING (device_id)
    WHERE device_id IS NOT NULL
    QUALIFY position <= 5
),
daily_trend AS (
    SELECT event_date, site_id, count(*) AS event_count, site_name
    FROM repaired LEFT JOIN clean_sites USING (site_id)
    WHERE site_id IS NOT NULL
    GROUP BY ALL
),
top_site_days AS (
    SELECT row_number() OVER (ORDER BY sum(event_count) DESC, site_name)::INTEGER AS position,
           site_name, (SELECT list(DISTINCT event_date) FROM daily_trend) AS dates
    FROM daily_trend
    WHERE site_name IS NOT NULL
    GROUP BY site_name
    QUALIFY position <= 5
),
top_sites_trend AS (
    SELECT position, site_name, event_date, coalesce(sum(event_count), 0)::BIGINT AS event_count
    FROM (SELECT position, site_name, unnest(dates) AS event_date FROM top_site_days)
    LEFT JOIN daily_trend USING (site_name, event_date)
    GROUP BY ALL
),
alert_breakdown AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, alert_type)::INTEGER AS position,
           alert_type, count(*) AS count
    FROM repaired
    WHERE alert_type IS NOT NULL
    GROUP BY alert_type
),
battery_by_type AS (
    SELECT row_number() OVER (ORDER BY avg_battery_pct, device_type)::INTEGER AS position, *
    FROM (SELECT device_type, round_even(round(10 * avg(battery_pct), 8), 0) / 10 AS avg_battery_pct
          FROM filled JOIN clean_devices USING (device_id)
          GROUP BY ALL)
),
battery_by_site AS (
    SELECT row_number() OVER (ORDER BY avg_battery_pct, site_id)::INTEGER AS position, *
    FROM (SELECT site_id, round_even(round(10 * avg(battery_pct), 8), 0) / 10 AS avg_battery_pct,
                 site_name
          FROM filled LEFT JOIN clean_sites USING (site_id)
          WHERE site_id IS NOT NULL
          GROUP BY ALL)
)
