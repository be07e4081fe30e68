"""Column expressions that many jobs share. They use built-in functions only and stay in the JVM."""
