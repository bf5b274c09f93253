"""Device fleet health: reporting coverage, silent devices and battery drain."""
