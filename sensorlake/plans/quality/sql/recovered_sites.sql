WITH spellings AS (
    SELECT id, lower(regexp_replace(id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS spelling
    FROM (SELECT unnest([device_id, site_id]) AS id FROM repaired
          UNION SELECT device_id FROM clean_devices
          UNION SELECT site_id FROM clean_sites)
),
alike AS (
    SELECT a.id, b.id AS other FROM spellings a JOIN spellings b USING (spelling)
),
clues AS (
    SELECT e.*,
           (SELECT if(count(*) = 1, min(s.site_id), NULL)
            FROM alike JOIN clean_sites s ON s.site_id = other WHERE id = e.site_id) AS listed,
           (SELECT d.site_id FROM clean_devices d WHERE d.device_id = e.device_id) AS own,
           (SELECT if(count(*) = 1, min(d.site_id), NULL)
            FROM alike JOIN clean_devices d ON d.device_id = other WHERE id = e.device_id) AS likely
    FROM (SELECT device_id, site_id, count(*) AS event_count FROM repaired GROUP BY ALL) e
    ANTI JOIN clean_sites USING (site_id)
)
SELECT device_id, site_id,
       coalesce(listed, if(coalesce(own, likely) IN (SELECT site_id FROM clean_sites),
                           coalesce(own, likely), NULL)) AS recovered_site_id,
       CASE WHEN listed IS NOT NULL THEN 'spelling'
            WHEN coalesce(own, likely) IN (SELECT site_id FROM clean_sites) THEN 'registry'
            WHEN coalesce(own, likely) = site_id THEN 'missing_from_site_file' END AS recovered_by,
       event_count
FROM clues
