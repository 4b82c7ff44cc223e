"""Column expressions for timestamps, JSON parsing, search keywords, labels and business rules."""
