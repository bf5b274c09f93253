"""The bronze layer: delivered CSV files, landed unchanged and read with declared schemas.

A *delivery* is a DataFrame of text lines: ``line_id``, ``entity``, ``file_name`` and ``line``.
``line_id`` orders lines within and across files, which the registries rely on for record order.
"""
