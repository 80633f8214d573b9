"""Models of sensorspark."""
