"""Operational reports and plans for distribution centres, built on the fact table."""
