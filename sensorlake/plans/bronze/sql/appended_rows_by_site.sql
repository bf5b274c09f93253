SELECT site_id,
       count(*) FILTER (NOT added) AS rows_before,
       count(*) FILTER (added) AS rows_added,
       count(*) AS rows_after
FROM (SELECT site_id, false AS added FROM sensor_events
      UNION ALL
      SELECT site_id, true FROM delivered_events)
GROUP BY site_id
