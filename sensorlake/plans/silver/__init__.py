"""The silver layer: cleaned sites, devices and events."""
