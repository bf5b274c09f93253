SELECT * FROM delivered_sites
