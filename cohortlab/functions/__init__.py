"""Column expressions and planning constants shared by the operators."""
