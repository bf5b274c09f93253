SELECT * FROM clean_sites
