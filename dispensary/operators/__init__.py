"""Reshaping, numbering, integrity checks, customer history and approximate aggregates."""
