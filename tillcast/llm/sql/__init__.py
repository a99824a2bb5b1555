"""DuckDB SQL reference implementations of the corpus queries, used by tests to verify results."""

from importlib import resources


def load_statement(name: str) -> str:
    """Load the reference ``SELECT`` statement for the named query."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
