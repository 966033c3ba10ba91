"""Reference DuckDB SQL for some of the corpus queries, used by the tests to verify results."""

from importlib.resources import files


def load_statement(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text()
