"""Column expressions for strict JSON, text, timestamps, numbers and record fields. All run inside the JVM."""
