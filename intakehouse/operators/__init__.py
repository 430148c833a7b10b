"""Schema-agnostic warehouse operators that take column names as arguments.

All operators tolerate data skew, where a single key accounts for a large share of the rows.
"""
