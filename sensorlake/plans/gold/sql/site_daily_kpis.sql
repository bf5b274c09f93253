SELECT * FROM daily_view
