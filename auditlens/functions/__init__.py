"""Column expressions applied to whole tables."""
