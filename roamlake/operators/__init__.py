"""DataFrame-to-DataFrame operators of the marts."""
