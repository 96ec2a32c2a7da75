"""Column expressions shared by the operators: splitting, parsing, predicates and formatting.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls Python per row.
"""
