"""Column expressions. All run natively in the JVM, except the UDFs in ``html`` and ``lenient``."""
