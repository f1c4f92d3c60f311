"""Column expressions for money, time, text and JSON. All of them run in the JVM."""
