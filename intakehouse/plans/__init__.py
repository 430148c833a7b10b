"""Business logic for the admissions warehouse, written as DataFrame transformations."""
