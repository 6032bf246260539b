"""Column expressions: parsing, geometry and labels, all JVM-side built-ins."""
