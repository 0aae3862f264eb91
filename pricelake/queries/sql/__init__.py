"""DuckDB statements that say what the queries return. The tests compare the two.

``<query>.sql`` reads the dataset's tables under their own names. In a ``WITH`` list, ``@name``
stands for the shared step in ``parts/name.sql``.
"""

import re
from importlib import resources

_FOLDER = resources.files(__name__)


def statement(name: str) -> str:
    """The statement for a query, with its shared steps written out."""
    text = _FOLDER.joinpath(f"{name}.sql").read_text()
    return re.sub(
        r"@(\w+)",
        lambda step: f"{step[1]} AS (\n{statement('parts/' + step[1])})",
        text,
    )


def statements() -> dict[str, str]:
    """The statement of every query that has one, by the query's name."""
    files = sorted(
        file.name for file in _FOLDER.iterdir() if file.name.endswith(".sql")
    )
    return {
        name: statement(name) for name in (file.removesuffix(".sql") for file in files)
    }
