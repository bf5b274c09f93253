SELECT ['region_category', 'region', 'category', 'total'][grouping(region, site_category) + 1]
           AS level,
       region, site_category,
       count(*) AS event_count, count(*) FILTER (alert_flag) AS alert_count,
       count(DISTINCT site_id) AS site_count, count(DISTINCT device_id) AS device_count
FROM repaired LEFT JOIN clean_sites USING (site_id)
GROUP BY CUBE (region, site_category)
HAVING event_count > 0
