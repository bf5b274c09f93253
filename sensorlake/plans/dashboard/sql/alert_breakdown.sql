SELECT * FROM alert_breakdown
