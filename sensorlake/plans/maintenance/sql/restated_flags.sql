WITH present AS (
    SELECT device_id, status
    FROM device_states
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY updated_at DESC NULLS LAST) = 1
)
SELECT event_date, site_id, count(*) AS row_count, count(*) FILTER (flag) AS inactive_rows,
       count(*) FILTER (flag AND device_is_inactive IS NOT TRUE) AS newly_flagged,
       count(*) FILTER (NOT flag AND device_is_inactive IS NOT FALSE) AS newly_cleared
FROM (SELECT *, (status <> 'active') IS TRUE AS flag
      FROM stored_events LEFT JOIN present USING (device_id))
GROUP BY event_date, site_id
