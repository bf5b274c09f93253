"""Data quality reports on raw feed defects and silver layer repairs."""
