"""Column expressions shared by the operators and the metric views."""
