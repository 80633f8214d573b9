"""Functions of sensorspark."""
