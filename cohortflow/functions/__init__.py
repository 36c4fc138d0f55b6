"""Row-level column expressions that run inside the JVM."""
