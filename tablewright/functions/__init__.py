"""Column expressions. They build plans, run no jobs, and evaluate inside the JVM."""
