"""Column expressions shared by the operators: event kinds and run clocks."""
