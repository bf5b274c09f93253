"""The gold layer: four views over the silver tables, their catalog entries and the BI extract."""
