SELECT * FROM daily_trend
