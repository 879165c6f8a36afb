"""Lazy source-to-fact DataFrame transformations shared by loads, streams and reports."""
