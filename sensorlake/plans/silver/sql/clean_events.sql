SELECT * EXCLUDE (critical, clipped, arrived_at) FROM filled
