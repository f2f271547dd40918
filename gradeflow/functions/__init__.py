"""Column expressions: numbers, dates, grading rules and feed documents."""
