"""Column expressions. All of them run inside the JVM and never raise on malformed input."""
