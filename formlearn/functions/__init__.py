"""Column expressions for answers, text and vectors, all evaluated inside the JVM."""
