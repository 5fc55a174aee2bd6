"""Row-level column expressions evaluated natively in the JVM."""
