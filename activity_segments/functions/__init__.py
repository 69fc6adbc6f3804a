"""Column expressions shared by the operators: text fields, dates, slots and geometry."""
