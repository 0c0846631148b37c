"""Column expressions shared by the operators: message parsing, time arithmetic, text helpers."""
