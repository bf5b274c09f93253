SELECT e.device_id, e.site_id, d.site_id AS registry_site_id,
       d.device_id IS NULL AS unknown_device,
       s.site_id IS NULL AS unknown_site,
       (e.site_id <> d.site_id) IS TRUE AS wrong_site,
       count(*) AS event_count
FROM repaired e
LEFT JOIN clean_devices d ON d.device_id = e.device_id
LEFT JOIN clean_sites s ON s.site_id = e.site_id
WHERE unknown_device OR unknown_site OR wrong_site
GROUP BY ALL
