"""Data quality checks that return violations, since Parquet tables do not enforce constraints."""
