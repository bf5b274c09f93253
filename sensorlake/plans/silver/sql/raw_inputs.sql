-- Shared steps: the typed raw tables as the input of cleaning.
input_sites AS (SELECT * FROM site_master),
input_devices AS (SELECT * FROM devices),
input_events AS (SELECT * FROM sensor_events)
