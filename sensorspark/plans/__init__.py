"""Plans of sensorspark."""
