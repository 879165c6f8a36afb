"""Exceptions that callers of the load jobs are expected to handle."""


class LoadRefused(Exception):
    """The input violated a constraint of the target table, which was left unchanged."""
