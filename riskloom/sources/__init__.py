"""Typed sources and sinks: table reads, warehouse tables, relational loads and reports."""
