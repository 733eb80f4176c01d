"""Collision-free names for the temporary columns that operators add."""

from collections.abc import Iterable


def make_unique_name(columns: Iterable[str], name: str) -> str:
    """Append underscores to `name` until it does not collide with `columns`, ignoring case."""
    existing_names = {column.lower() for column in columns}
    while name.lower() in existing_names:
        name += "_"
    return name
