"""Column builders: pure ``Column -> Column`` functions evaluated inside Spark's
generated code, with no Python in the per-row path."""
