"""Streaming of sensorspark."""
