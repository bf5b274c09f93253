"""Device registry change tracking, built from the silver devices and standardised updates.

Updates are applied in order of ``updated_at``, then ``update_no``, regardless of arrival order.
Rows with a null device ID are ignored.
"""
