"""Column expressions shared by all jobs. All are evaluated in the JVM, without Python UDFs."""
