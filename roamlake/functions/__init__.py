"""Column expressions shared by the operators: parsing, geometry, time zones."""
