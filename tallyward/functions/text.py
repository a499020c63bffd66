"""Text helpers that reproduce Python's string semantics with built-in Spark expressions.

The validating job was specified in terms of Python's ``str.strip``, ``str.isdigit``,
``str.upper`` and ``int`` parsing.  Spark's ``trim`` only removes spaces and its regex
classes follow Java's Unicode tables, so the character sets used here are derived once
from Python's own rules (``str.isspace``, ``str.isdigit``, ``str.isdecimal``) and turned
into explicit regex classes and ``translate`` maps.  Everything stays a JVM expression.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ranges(codepoints: list[int]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for cp in codepoints:
        if out and cp == out[-1][1] + 1:
            out[-1] = (out[-1][0], cp)
        else:
            out.append((cp, cp))
    return out


def _regex_class(codepoints: list[int]) -> str:
    parts = []
    for lo, hi in _ranges(codepoints):
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "[" + "".join(parts) + "]"


@lru_cache(maxsize=None)
def whitespace_class() -> str:
    """Regex class of the characters Python's ``str.strip()`` removes."""
    return _regex_class([c for c in range(0x110000) if chr(c).isspace()])


@lru_cache(maxsize=None)
def digit_class() -> str:
    """Regex class of the characters for which Python's ``str.isdigit()`` holds."""
    return _regex_class([c for c in range(0x110000) if chr(c).isdigit()])


@lru_cache(maxsize=None)
def decimal_class() -> str:
    """Regex class of Unicode decimal digits (general category Nd), any script."""
    return _regex_class([c for c in range(0x110000) if chr(c).isdecimal()])


@lru_cache(maxsize=None)
def unprintable_class() -> str:
    """Regex class of the characters that Python's ``repr`` escapes; surrogates, which no text holds, are left out."""
    return _regex_class([c for c in range(0x110000) if not chr(c).isprintable() and not 0xD800 <= c < 0xE000])


@lru_cache(maxsize=None)
def decimal_translation() -> tuple[str, str]:
    src, dst = [], []
    for c in range(0x110000):
        ch = chr(c)
        if ch.isdecimal() and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def _lit(s: str) -> Column:
    return F.lit(s)


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space exactly like Python's ``str.strip()``."""
    ws = whitespace_class()
    return F.regexp_replace(c, _lit(f"^{ws}+|{ws}+$"), _lit(""))


def normalize_text(c: Column, upper: bool = False) -> Column:
    """Strip surrounding white space, optionally upper-casing the result."""
    out = strip_ws(c)
    return F.upper(out) if upper else out


def is_digits(c: Column) -> Column:
    """True when the text is non-empty and every character is a digit (``str.isdigit``).

    NULL input gives false, never NULL, so rules built on it cannot let a row through
    by evaluating to NULL.  ``\\\\z`` is the very end of the text; ``$`` would let a final
    line break pass.
    """
    return F.coalesce(c.rlike(f"^{digit_class()}+\\z"), F.lit(False))


def ascii_digits(c: Column) -> Column:
    """Map decimal digits of every script to ASCII ``0-9``; other characters are kept."""
    src, dst = decimal_translation()
    return F.translate(c, src, dst)


def is_int_literal(c: Column) -> Column:
    """True when the text is an integer literal Python's ``int()`` accepts in base 10.

    Surrounding white space, one leading sign, decimal digits of any script and single
    underscores between digits are allowed.
    """
    d = decimal_class()
    return F.coalesce(strip_ws(c).rlike(f"^[+-]?{d}+(?:_{d}+)*$"), F.lit(False))


def int_literal_digits(c: Column) -> Column:
    """Canonical decimal text of an integer literal: sign only when negative, no leading zeros.

    Only meaningful where :func:`is_int_literal` holds.  Works on text, so literals far
    beyond the 64-bit range keep their exact value.
    """
    body = F.regexp_replace(ascii_digits(strip_ws(c)), r"[_+\-]", "")
    body = F.regexp_replace(body, r"^0+(?=.)", "")
    negative = strip_ws(c).startswith("-") & (body != "0")
    return F.when(negative, F.concat(F.lit("-"), body)).otherwise(body)


def int_literal_in_range(c: Column, lo: int, hi: int) -> Column:
    """True when an integer literal's value lies in ``[lo, hi]`` (bounds within +-10**9)."""
    text = int_literal_digits(c)
    width = max(len(str(abs(lo))), len(str(abs(hi)))) + 1
    value = F.when(F.length(text) <= width, text.try_cast("long"))
    return F.coalesce((value >= lo) & (value <= hi), F.lit(False))


NUMBER_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
"""A plain decimal number: optional sign, digits with at most one point, optional exponent."""


def to_number(c: Column) -> Column:
    """Read text as a double when it is a plain decimal number, else NULL.

    ``try_cast`` alone would accept ``NaN``, ``Infinity`` and suffixes such as ``1d``;
    the pattern guard rejects them.
    """
    s = strip_ws(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def round1(c: Column) -> Column:
    """Round a double to one decimal the way Python's ``round(x, 1)`` does.

    Rounding is half-to-even on the exact binary value (0.25 -> 0.2, 0.35 -> 0.3,
    61.75 -> 61.8).  ``format_number`` with an explicit pattern uses Java's
    ``DecimalFormat``, which rounds the exact binary value half-even; Spark's ``round``
    and ``bround`` round the shortest decimal representation instead.
    """
    return F.call_function("format_number", c, F.lit("0.0")).cast("double")


def percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` (multiply first), 0.0 when ``whole`` is 0."""
    return F.coalesce(F.try_divide(F.lit(100.0) * part.cast("double"), whole.cast("double")),
                      F.lit(0.0))


def percentage(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` (divide first), 0.0 when ``whole`` is 0; it can differ from :func:`percent` in the last digit."""
    return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0), F.lit(0.0))


def rounded_ratio(part: Column, whole: Column) -> Column:
    """``part / whole`` rounded like :func:`round1`, 0.0 when ``whole`` is 0 or NULL."""
    return F.coalesce(round1(F.try_divide(part.cast("double"), whole.cast("double"))), F.lit(0.0))


def pad_left(c: Column, width: int) -> Column:
    """Right-align text in ``width`` characters; longer text is kept whole (unlike ``lpad``)."""
    return F.format_string(f"%{width}s", c)


def pad_right(c: Column, width: int) -> Column:
    """Left-align text in ``width`` characters; longer text is kept whole (unlike ``rpad``)."""
    return F.format_string(f"%-{width}s", c)


# ---------------------------------------------------------------------------------------
# The same helpers as SQL expression text.  A plan built from one SQL expression costs one
# call into the JVM instead of one per function, which matters for wide rule sets rebuilt
# for every micro-batch.  Patterns are raw string literals (r'...'), so backslashes reach
# the regex engine unchanged.


def strip_sql(e: str) -> str:
    ws = whitespace_class()
    return f"regexp_replace({e}, r'^{ws}+|{ws}+$', '')"


def is_digits_sql(e: str) -> str:
    return f"coalesce({e} RLIKE r'^{digit_class()}+\\z', false)"


def ascii_digits_sql(e: str) -> str:
    src, dst = decimal_translation()
    return f"translate({e}, '{src}', '{dst}')"


def is_int_literal_sql(e: str, stripped: bool = False) -> str:
    """``stripped``: ``e`` has already had surrounding white space removed."""
    d = decimal_class()
    s = e if stripped else strip_sql(e)
    return f"coalesce({s} RLIKE r'^[+-]?{d}+(?:_{d}+)*$', false)"


def int_literal_digits_sql(e: str, stripped: bool = False) -> str:
    s = e if stripped else strip_sql(e)
    body = f"regexp_replace(regexp_replace({ascii_digits_sql(s)}, r'[_+\\-]', ''), r'^0+(?=.)', '')"
    return f"CASE WHEN startswith({s}, '-') AND {body} <> '0' THEN concat('-', {body}) ELSE {body} END"


def literal_sql(e: str, length: int = 200) -> str:
    """A text as Python's ``repr`` writes it, cut to ``length`` characters.

    It stands in single quotes, or in double quotes if it holds a single one but no double one.
    """
    quote = f"CASE WHEN instr({e}, chr(39)) > 0 AND instr({e}, chr(34)) = 0 THEN chr(34) ELSE chr(39) END"
    code = "lower(hex(ascii(c)))"
    named = " ".join(f"WHEN chr({number}) THEN concat(chr(92), {text})" for number, text in
                     ((92, "chr(92)"), (9, "'t'"), (10, "'n'"), (13, "'r'")))
    escaped = (f"CASE c {named} ELSE CASE WHEN c = chr(39) AND instr({e}, chr(34)) > 0 THEN concat(chr(92), c) "
               f"WHEN c RLIKE r'{unprintable_class()}' THEN concat(chr(92), CASE WHEN ascii(c) < 256 "
               f"THEN concat('x', lpad({code}, 2, '0')) WHEN ascii(c) < 65536 THEN concat('u', lpad({code}, 4, '0')) "
               f"ELSE concat('U', lpad({code}, 8, '0')) END) ELSE c END END")
    return f"left(concat({quote}, array_join(transform(split(left({e}, {length}), ''), c -> {escaped}), ''), {quote}), {length})"


def digits_in_range_sql(digits: str, lo: int, hi: int) -> str:
    """Whether canonical integer text (see :func:`int_literal_digits_sql`) lies in ``[lo, hi]``."""
    width = max(len(str(abs(lo))), len(str(abs(hi)))) + 1
    value = f"CASE WHEN length({digits}) <= {width} THEN try_cast({digits} AS BIGINT) END"
    return f"coalesce({value} BETWEEN {lo} AND {hi}, false)"


def int_literal_in_range_sql(e: str, lo: int, hi: int) -> str:
    return digits_in_range_sql(int_literal_digits_sql(e), lo, hi)
