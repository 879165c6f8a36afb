"""Approximate analytics using sketches, sampling and statistical models."""
