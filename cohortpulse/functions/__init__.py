"""Column expressions: time zones and the study calendar, names and numbers."""
