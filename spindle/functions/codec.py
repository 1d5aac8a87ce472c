"""Message codec: bytes to text, JSON to struct, time strings to timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from spindle.config import WIRE_TIME_FORMAT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(value: Column | str) -> Column:
    """Decode bytes as UTF-8; each invalid byte sequence becomes U+FFFD.

    NULL stays NULL and empty bytes give the empty string. Nothing is trimmed.
    """
    return F.make_valid_utf8(_col(value).cast("string"))


def parse_json(text: Column | str, schema: StructType) -> Column:
    """Parse one JSON object against a fixed schema, permissively.

    Keys match case-sensitively and extra keys are ignored. A field whose value
    does not fit its type is NULL while the other fields are kept; input that
    is not exactly one JSON object gives a struct of NULLs (or NULL).
    """
    # Spark ignores what follows an object. As the first of two array elements, it is alone only if there are two.
    pair = F.concat(F.lit("["), _col(text), F.lit(",{}]"))
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.array(F.from_json(pair, ArrayType(schema), options))
    # A lambda's argument is computed once, so each text is parsed once.
    return F.element_at(F.transform(parsed, lambda found: F.when(F.size(found) == 2, found[0])), 1)


def event_time(text: Column | str, strict: bool = True, fmt: str = WIRE_TIME_FORMAT) -> Column:
    """Read a naive time string in the session zone (UTC for this library).

    ``strict`` fails the job on any non-null string that does not match the
    pattern exactly (ANSI ``to_timestamp``); otherwise such strings give NULL.
    A year with a sign, which Spark's patterns accept, does not match.
    """
    c = _col(text)
    signed = F.substring(c, 1, 1).isin("+", "-")
    if strict:
        # A question mark before the sign makes the parser refuse and quote the string.
        return F.to_timestamp(F.when(signed, F.concat(F.lit("?"), c)).otherwise(c), fmt)
    return F.try_to_timestamp(F.when(~signed, c), F.lit(fmt))


def wire_time(ts: Column | str, fmt: str = WIRE_TIME_FORMAT) -> Column:
    """Format a timestamp in the wire format; fractions are dropped, not rounded."""
    return F.date_format(_col(ts), fmt)


def json_value(*cols: Column | str) -> Column:
    """Serialise columns as one compact UTF-8 JSON object; NULL fields are omitted."""
    return F.to_json(F.struct(*[_col(c) for c in cols])).cast("binary")
