SELECT device_id, site_id, device_type, install_date, firmware_version, status, updated_at,
       CASE WHEN updated_at IS NULL THEN 'kept'
            WHEN device_id IN (SELECT device_id FROM clean_devices) THEN 'updated'
            ELSE 'inserted' END AS action
FROM device_states
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY updated_at DESC NULLS LAST) = 1
