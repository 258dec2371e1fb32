"""Column expressions for text, money, dates and tree paths. All of them run inside the JVM."""
