"""PII detection and redaction. See :mod:`.detection` for the entry points."""
