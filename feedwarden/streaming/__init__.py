"""Long-running Structured Streaming jobs.

These jobs do not use watermarks, because late rows must never be dropped. Low-cardinality
aggregates use Spark's state store. State that grows with every event is kept in versioned tables,
where each batch reads only the affected keys and late rows update previously published results.
"""
