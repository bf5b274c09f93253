SELECT * FROM delivered_events
