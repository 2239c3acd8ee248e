"""Column expressions and small helpers. All run in the JVM and are independent of the time zone and ANSI mode."""
