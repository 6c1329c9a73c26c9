"""Batch jobs: analyses, history maintenance, genre vocabulary, ingest and exports."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement beside the job ``name`` that states its result, for testing."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def has_reference_sql(name: str) -> bool:
    return resources.files(__package__).joinpath(f"{name}.sql").is_file()
