"""Column expressions shared by the operators: calendar arithmetic, flags and text parsing."""
