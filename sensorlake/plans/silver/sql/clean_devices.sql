SELECT * FROM clean_devices
