"""Access to the plain-SQL statements of job results stored beside the jobs."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all stored statements."""
    return sorted(
        entry.name[: -len(".sql")]
        for entry in resources.files(__package__).iterdir()
        if entry.name.endswith(".sql")
    )
