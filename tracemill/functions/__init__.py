"""Column expressions that use only Spark's built-in functions, so they benefit from code generation."""
