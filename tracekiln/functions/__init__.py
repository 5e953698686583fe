"""Column expressions for payload decoding, timestamps, masking and literals. All run in the JVM."""
