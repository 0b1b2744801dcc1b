"""Column expressions for cleaning individual values. All run in the JVM, without Python UDFs."""
