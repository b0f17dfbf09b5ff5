"""Feed-agnostic DataFrame operators.

All operators are designed for skewed data: a single group may hold a large share of the rows, so
an entire group is never sent to one task.
"""
