"""DuckDB SQL equivalents of the corpus queries, over views named after the input tables. Tests compare the results."""

from importlib import resources


def load_statement(name: str) -> str:
    return (resources.files(__name__) / f"{name}.sql").read_text("utf-8")
