"""DuckDB statements that state what the batch jobs return, used to test them.

Each ``<name>.duckdb.sql`` file beside this module holds the final query of one job.
Queries refer to ``typed`` (the parsed feed) and ``enriched`` (the enriched readings),
defined by ``typed_readings_base.duckdb.sql`` and ``enriched_readings.duckdb.sql`` and
prefixed as common table expressions. ``{ws}`` stands for the set of white space
characters that cells are trimmed of.
"""

from __future__ import annotations

from importlib import resources

from roadflow.functions.parsing import WHITE_SPACE

_HERE = resources.files("roadflow.plans")
_SUFFIX = ".duckdb.sql"
_BASES = ("typed_readings_base", "enriched_readings")


def _read(name: str) -> str:
    return _HERE.joinpath(f"{name}{_SUFFIX}").read_text()


def _with_white_space(sql: str) -> str:
    literal = " || ".join(f"chr({ord(c)})" for c in WHITE_SPACE)
    return sql.replace("{ws}", f"({literal})")


def available() -> list[str]:
    names = [p.name[: -len(_SUFFIX)] for p in _HERE.iterdir() if p.name.endswith(_SUFFIX)]
    return sorted(n for n in names if n not in _BASES)


def statement(name: str) -> str:
    """The complete DuckDB statement for one job."""
    return compose(_read(name))


def compose(body: str) -> str:
    """A final query over ``typed`` and ``enriched`` made into a complete statement."""
    typed = _with_white_space(_read("typed_readings_base"))
    enriched = _read("enriched_readings")
    body = _with_white_space(body)
    ctes = f"typed AS (\n{typed}\n), enriched AS (\n{enriched}\n)"
    lines = [ln for ln in body.splitlines() if not ln.startswith("--")]
    body = "\n".join(lines).strip()
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
