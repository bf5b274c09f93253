WITH changes AS (
    SELECT *
    FROM device_states
    QUALIFY [site_id, firmware_version, status] IS DISTINCT FROM
        lag([site_id, firmware_version, status])
            OVER (PARTITION BY device_id ORDER BY updated_at NULLS FIRST)
)
SELECT device_id, row_number() OVER in_order::INTEGER AS version,
       site_id, firmware_version, status,
       updated_at AS valid_from, lead(updated_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY device_id ORDER BY updated_at NULLS FIRST)
