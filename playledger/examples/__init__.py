"""Usage examples that apply each function and operator to the raw tables in isolation."""
