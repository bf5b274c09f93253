"""Approximate aggregations that use fixed-size sketches to avoid large shuffles."""
