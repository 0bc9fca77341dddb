"""Column expressions that use only built-in functions, so evaluation stays in the JVM."""
