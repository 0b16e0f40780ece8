"""Queries restated in DuckDB's SQL, over views named after the input tables. The tests compare the two."""

from importlib import resources

_SHARED_VIEWS = "shared_views"


def names() -> list[str]:
    found = {
        entry.name.removesuffix(".sql")
        for entry in resources.files(__name__).iterdir()
        if entry.name.endswith(".sql")
    }
    return sorted(found - {_SHARED_VIEWS})


def load_statement(name: str) -> str:
    """The complete statement for a query: its own file, after the views that the files share."""
    shared, own = (
        (resources.files(__name__) / f"{part}.sql").read_text("utf-8")
        for part in (_SHARED_VIEWS, name)
    )
    return f"{shared}SELECT * FROM (\n{own})"
