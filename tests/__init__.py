"""Tests for the sensorlake library."""
