"""Parsing of raw feed text into typed values.

The feed holds every cell as text. A cell only becomes a value when its whole trimmed
text has the expected form; missing-value tokens (``N/A``, ``NaN``, ``None`` ...),
spreadsheet junk (``#VALUE!``, ``1,204``) and impossible dates become null rather than
failing the job, so the rules work the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space characters removed around a cell: ASCII white space, the information
# separators, and the Unicode space separators, line and paragraph separators.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Optional sign, at least one digit, optional fraction, optional exponent.
_DECIMAL = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# Optional sign and digits only.
_INTEGER = r"[+-]?[0-9]+"
# Exactly YYYY-MM-DD HH:MM:SS.
_READING_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The text with surrounding white space removed."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def _written_as(c: Column | str, form: str) -> Column:
    """The trimmed text if all of it has the given form, else null.

    Nearly all cells are written without surrounding white space and are recognised as they
    are; only the others take the slower search. Other text becomes null here, as a cast that
    fails on it costs more than both.
    """
    cell, padded = _col(c), f"^[{WHITE_SPACE}]*({form})[{WHITE_SPACE}]*$"
    plain = F.when(F.regexp_like(cell, F.lit(f"^{form}\\z")), cell)
    return plain.when(F.regexp_like(cell, F.lit(padded)), F.regexp_extract(cell, padded, 1))


def finite_number(c: Column | str) -> Column:
    """A finite decimal number written as plain text, else null."""
    x = _written_as(c, _DECIMAL).try_cast("double")
    return F.nullif(F.nullif(x, F.lit(float("inf"))), F.lit(float("-inf")))


def whole_number(c: Column | str) -> Column:
    """An int written with an optional sign and digits only (``3.0`` is null)."""
    return _written_as(c, _INTEGER).try_cast("int")


def reading_time(c: Column | str, fmt: str | None = None) -> Column:
    """A real calendar time written exactly as ``YYYY-MM-DD HH:MM:SS``, else null.

    With ``fmt`` (a Spark datetime pattern such as ``dd/MM/yyyy HH:mm``) the text is
    parsed with that pattern instead; text that does not match it is null. No format is
    ever guessed from the data.
    """
    if fmt is not None:
        return F.try_to_timestamp(trimmed(c), F.lit(fmt)).cast("timestamp_ntz")
    return _written_as(c, _READING_TIME).try_cast("timestamp_ntz")
