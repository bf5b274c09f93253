"""Skew-tolerant DataFrame operators. Each stays parallel when one key holds a third of all rows."""
