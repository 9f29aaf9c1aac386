"""Text fingerprints of rows: MD5 over '|'-joined values, and JSON record hashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "<null>"


def as_text(c: Column | str) -> Column:
    """Canonical text of a value: dates YYYY-MM-DD, integers plain, decimals at their scale."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(NULL_TEXT))


def md5_of(values: Sequence[Column | str]) -> Column:
    """Lower-case hex MD5 of the values' text joined by '|' (NULL written as '<null>')."""
    return F.md5(F.concat_ws("|", *[as_text(v) for v in values]))


def _json_escape_non_ascii(text: Column) -> Column:
    """Write every non-ASCII character of JSON text as a \\uXXXX escape (UTF-16 units)."""
    chars = F.split(text, "(?!^)")
    escaped = F.transform(
        chars,
        lambda ch: F.when(F.ascii(ch) < 128, ch).otherwise(
            F.when(F.length(F.encode(ch, "UTF-16BE")) == 2,
                   F.concat(F.lit("\\u"), F.lower(F.lpad(F.hex(F.encode(ch, "UTF-16BE")), 4, "0"))))
            .otherwise(F.concat(
                F.lit("\\u"), F.lower(F.substring(F.hex(F.encode(ch, "UTF-16BE")), 1, 4)),
                F.lit("\\u"), F.lower(F.substring(F.hex(F.encode(ch, "UTF-16BE")), 5, 4))))))
    return F.array_join(escaped, "")


def json_record_hash(columns: Sequence[str]) -> Column:
    """MD5 of a compact JSON object of ``columns`` with sorted keys, NULL as null, ASCII-only text."""
    names = sorted(columns)
    payload = F.to_json(F.struct(*[F.col(f"`{n}`").alias(n) for n in names]),
                        {"ignoreNullFields": "false"})
    ascii_only = F.when(payload.rlike("[^\\x00-\\x7F]"), _json_escape_non_ascii(payload)).otherwise(payload)
    return F.md5(ascii_only)
