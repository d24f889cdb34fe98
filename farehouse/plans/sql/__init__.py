"""Reference queries in plain DuckDB SQL over the input tables, used by the tests to verify job results.

Queries can reference the layers defined as CTEs in `_layers.sql`.
"""

from functools import cache
from importlib.resources import files

_LAYERS_SQL_NAME = "_layers"


def _text(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


@cache
def names() -> frozenset[str]:
    stems = (
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    return frozenset(stems) - {_LAYERS_SQL_NAME}


def with_layer_ctes(query: str) -> str:
    return f"{_text(_LAYERS_SQL_NAME)}SELECT * FROM (\n{query}\n)"


def build_statement(name: str) -> str:
    return with_layer_ctes(_text(name))
