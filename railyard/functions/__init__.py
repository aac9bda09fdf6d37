"""Column expressions: clock text, feed timestamps, delays, trip status."""
