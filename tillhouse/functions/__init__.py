"""Column expressions. All of them run in the JVM, and none fails on dirty input."""
