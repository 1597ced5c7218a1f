"""Column expressions: parsing, exact arithmetic, dates and display formats."""
