SELECT * FROM delivered_devices
