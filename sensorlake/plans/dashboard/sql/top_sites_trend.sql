SELECT * FROM top_sites_trend
