"""The migration jobs: extract, standardize, load, the whole migration and incremental runs."""
