"""Column expressions for text formats, number formatting and vector arithmetic. All run in the JVM."""
