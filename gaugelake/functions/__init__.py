"""Column expressions for export timestamps, values, cells and items. All of them run in the JVM."""
