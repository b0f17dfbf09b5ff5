"""Sinks for partitioned tables, versioned tables, named files and snapshots."""
