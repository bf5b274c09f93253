SELECT device_id, site_id, firmware_version, status, update_no, updated_at
FROM device_states
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY updated_at DESC NULLS LAST) = 1
