"""Column expressions: the log grammar, time-of-day arithmetic and text measures."""
