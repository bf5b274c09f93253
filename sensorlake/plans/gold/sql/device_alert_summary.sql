SELECT * FROM device_view
