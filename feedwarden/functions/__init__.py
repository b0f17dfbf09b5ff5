"""Column expressions using only built-in Spark functions, safe in ANSI mode and any time zone."""
