"""End-to-end jobs and incremental maintenance built from the operators."""
