"""Column expressions: JSON fields, dates and periods, failure causes."""
