"""Text expressions: quote-aware field splitting, BOM removal, UTF-8 decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"


def _field_pattern(sep: str) -> str:
    """Regex for one delimited field, preceded by its separator.

    A field is either quoted (``"`` ... ``"`` with ``""`` standing for one quote,
    possibly unterminated when a line was cut short, then any text up to the
    next separator) or plain text without the separator. Possessive quantifiers
    keep the JVM regex engine linear on long fields.
    """
    s = "\\" + sep if sep in ".^$|?*+()[]{}\\" else sep
    return f'{s}((?:"(?:[^"]|"")*+(?:"|\\z)[^{s}]*+)|[^{s}]*+)'


def raw_fields(line: Column, sep: str) -> Column:
    """Split ``line`` into its fields, still quoted as written."""
    return F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(_field_pattern(sep)), 1)


_QUOTED = r'(?s)^"((?:[^"]|"")*+)"?(.*)\z'


def unquote(field: Column) -> Column:
    """Remove CSV quoting: ``"a""b"`` gives ``a"b``; plain text is unchanged."""
    inner = F.replace(F.regexp_extract(field, _QUOTED, 1), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, _QUOTED, 2))) \
        .otherwise(field)


def split_fields(line: Column, sep: str) -> Column:
    """Quote-aware split of a delimited line into unquoted field texts.

    Lines without any quote character (almost all of them) take a plain
    ``split``, which gives the same fields; only quoted lines use the regex.
    """
    plain = F.split(line, "\\" + sep if sep in ".^$|?*+()[]{}\\" else sep, -1)
    return F.when(F.contains(line, F.lit('"')), F.transform(raw_fields(line, sep), unquote)) \
        .otherwise(plain)


def strip_bom(text: Column) -> Column:
    """Drop a leading byte-order mark."""
    return F.regexp_replace(text, "^" + BOM, "")


def utf8_text(data: Column) -> Column:
    """Decode bytes as UTF-8; invalid sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(data.cast("string"))


def csv_quote(text: Column, sep: str = ",") -> Column:
    """Quote a field for a comma CSV line when it holds the separator or a quote."""
    doubled = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    needs = F.contains(text, F.lit(sep)) | F.contains(text, F.lit('"'))
    return F.when(needs, doubled).otherwise(text)
