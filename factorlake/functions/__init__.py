"""Column builders for factors and the window frames they use."""
