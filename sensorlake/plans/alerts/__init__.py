"""Alert analysis for operators: episodes, outages, incidents and daily anomalies."""
