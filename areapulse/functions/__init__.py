"""Column expressions that parse, compute and format scalar values. All of them run in the JVM."""
