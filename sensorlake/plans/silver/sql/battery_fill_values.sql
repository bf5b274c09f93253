WITH sites AS (
    SELECT site_id, count(*) AS event_count, count(*) - count(battery_pct) AS missing_count,
           (SELECT median(battery_pct) FROM site_filled) AS fallback
    FROM repaired
    GROUP BY site_id
)
SELECT site_id, event_count, missing_count, site_median,
       coalesce(site_median, fallback) AS fill_value,
       CASE WHEN site_median IS NOT NULL THEN 'site'
            WHEN fallback IS NOT NULL THEN 'global' END AS fill_source
FROM sites LEFT JOIN site_medians USING (site_id)
