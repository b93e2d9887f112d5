"""Incremental maintenance of derived tables while check-ins keep arriving."""
