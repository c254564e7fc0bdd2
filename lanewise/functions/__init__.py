"""Column expressions shared by the operators. All of them are Spark built-ins and run in the JVM."""
