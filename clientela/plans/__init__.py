"""Composed jobs: reports, histories and incremental maintenance."""
