"""Column-level helpers: pure ``Column -> Column`` expressions that stay inside
whole-stage code generation (no Python UDFs)."""
