"""Jobs grouped by feed. Each package's `queries` module runs its jobs on a folder of tables."""
