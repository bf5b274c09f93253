SELECT event_date, site_id,
       count(*) AS event_count,
       count(*) FILTER (battery_pct_is_null) AS battery_imputed,
       count(*) FILTER (signal_strength_is_invalid) AS signal_invalid,
       count(*) FILTER (clipped) AS temperature_clipped,
       count(*) FILTER (device_is_inactive) AS inactive_device_events,
       count(*) FILTER (
           NOT (battery_pct_is_null OR signal_strength_is_invalid OR clipped OR device_is_inactive)
       ) AS clean_events,
       clean_events / event_count AS clean_share
FROM repaired
GROUP BY event_date, site_id
