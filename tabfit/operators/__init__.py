"""Schema-driven operators that work on any DataFrame."""
