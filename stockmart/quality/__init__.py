"""Data quality audits for records that the loads silently drop, duplicate or miss."""
