"""Column expressions. All but the Avro encoder run inside the JVM."""
