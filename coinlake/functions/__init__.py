"""Column expressions: typing of text leaves and derived measures."""
