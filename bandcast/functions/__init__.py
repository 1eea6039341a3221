"""Column expressions: pure, row-wise and evaluated inside the JVM."""
