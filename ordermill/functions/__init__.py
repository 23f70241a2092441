"""Column expressions shared across layers. All run in the JVM and are independent of the session time zone."""
