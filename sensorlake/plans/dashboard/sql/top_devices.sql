SELECT * FROM top_devices
