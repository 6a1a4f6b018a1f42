"""Raw JSON lines: telling events from blank and malformed lines, and reading JSON values.

A landing line is an *event* when it is one JSON object.  It is *blank* when it is empty or
only white space, and *malformed* when it is neither blank nor an object (truncated text,
an array, a bare number).  Keys match in exact case, so ``META`` or ``CC`` are not the
declared fields; undeclared keys are ignored.  A leaf read as text keeps strings as decoded
and gives numbers and booleans as their JSON text; a missing key, a JSON null or a path
through a non-object gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLANK = r"^\s*$"
_BRACES = r"(?s)^\s*\{.*\}\s*$"
# A bare number after the texts and other characters before it.
_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_line(line: Column | str) -> Column:
    """VARIANT of a line, or null where the text is not valid JSON."""
    return F.try_parse_json(_col(line))


def is_blank(line: Column | str) -> Column:
    line = _col(line)
    return line.isNull() | line.rlike(_BLANK)


def json_object(line: Column | str) -> Column:
    """True where the whole line is one JSON object in strict syntax; text after it or a second object makes it false."""
    line = _col(line)
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    values = F.size(F.from_json(F.concat(F.lit("["), line, F.lit(",0]")), "array<string>", strict))
    return F.coalesce(line.rlike(_BRACES) & (values == 2), F.lit(False))


def is_malformed(line: Column | str) -> Column:
    """True for a non-blank line that is not one JSON object."""
    return ~is_blank(line) & ~json_object(line)


def numbers_as_text(line: Column | str) -> Column:
    """The line with its bare numbers in quotes, so that reading them as text keeps every digit."""
    line = _col(line)
    return F.when(line.rlike(r"[:\[,]\s*-?[0-9]"), F.regexp_replace(line, _NUMBER, '$1"$2"')).otherwise(line)


def json_field(parsed: Column, path: str) -> Column:
    """Text of the value at a ``$.a.b`` path; null where absent or null."""
    return F.try_variant_get(parsed, path, "string")
