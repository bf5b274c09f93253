SELECT * FROM battery_by_type
