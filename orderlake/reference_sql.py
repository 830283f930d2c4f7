"""Reference SQL (DuckDB dialect) stating what each query returns.

Each query with a reference has a ``<name>.sql`` file in the ``sql``
folder beside its code.  The SQL reads the store's tables as views under
their names (store_orders, order_messages, ...).  Queries over topic
messages select from ``classified_messages``, the reference decoding and
validation of every message, which is prepended as a common table
expression.  Tests run these statements on DuckDB over the same Parquet
tables and compare the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_FOLDERS = ("orderlake.plans", "orderlake.operators", "orderlake.streaming")
_CLASSIFIED = "classified_messages"


def _raw(name: str) -> str | None:
    for package in _FOLDERS:
        path = resources.files(package).joinpath("sql", f"{name}.sql")
        if path.is_file():
            return path.read_text()
    return None


def available() -> list[str]:
    names = set()
    for package in _FOLDERS:
        folder = resources.files(package).joinpath("sql")
        if folder.is_dir():
            names.update(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
    return sorted(names - {_CLASSIFIED})


def statement(name: str) -> str:
    """The reference SQL of query ``name``, ready to run on DuckDB."""
    text = _raw(name)
    if text is None:
        raise KeyError(name)
    text = text.strip().rstrip(";")
    if _CLASSIFIED in text:
        cte = f"{_CLASSIFIED} AS ({_raw(_CLASSIFIED).strip().rstrip(';')})"
        if text.upper().startswith("WITH "):
            text = f"WITH {cte},\n{text[5:]}"
        else:
            text = f"WITH {cte}\n{text}"
    return text
