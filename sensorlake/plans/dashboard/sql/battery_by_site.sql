SELECT * FROM battery_by_site
