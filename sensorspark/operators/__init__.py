"""Operators of sensorspark."""
