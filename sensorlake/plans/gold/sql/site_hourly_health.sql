SELECT * FROM hourly_view
