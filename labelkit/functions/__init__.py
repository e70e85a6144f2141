"""Column expressions. All are built-in Spark expressions, so they stay inside whole-stage codegen and
work unchanged on streaming DataFrames."""
