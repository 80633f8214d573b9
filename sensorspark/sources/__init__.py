"""Sources of sensorspark."""
