"""Split a column of CSV lines into fields with built-in expressions.

Spark's ``from_csv`` cannot tell an empty trailing field from an absent one, yet the
validation rules depend on the exact field count, so the split is written as one regex
scan plus a per-field decode.  The dialect is the common spreadsheet one (the default of
Python's ``csv`` module):

* fields are separated by commas;
* a field that starts with a double quote runs to the closing quote, and a doubled quote
  inside it stands for one quote;
* text after the closing quote is appended to the field unchanged;
* an unterminated quote runs to the end of the line;
* a quote inside an unquoted field is an ordinary character;
* an empty line has no fields, and a trailing comma gives a last, empty field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, with the separator in front of it.  Possessive quantifiers keep the scan
# linear: a quoted field is [quote][non-quotes or doubled quotes][optional close quote]
# [anything up to the next comma]; an unquoted field is anything up to the next comma.
FIELD_PATTERN = r',(?:"(?:[^"]++|"")*+"?[^,]*|[^,]*)'
_QUOTED = r'^,"((?:[^"]++|"")*+)"?([^,]*)$'


def split_csv(line: Column) -> Column:
    """``array<string>`` of the fields of each line; an empty line gives an empty array.

    NULL lines give NULL.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 0)

    def decode(x: Column) -> Column:
        quoted = F.concat(
            F.replace(F.regexp_extract(x, _QUOTED, 1), F.lit('""'), F.lit('"')),
            F.regexp_extract(x, _QUOTED, 2),
        )
        return F.when(x.startswith(',"'), quoted).otherwise(F.substring(x, 2, 1 << 30))

    # Without a quote every comma separates, which needs no decoding.
    return F.when(line == "", F.array().cast("array<string>")) \
        .when(~line.contains('"'), F.split(line, ",", -1)).otherwise(F.transform(raw, decode))


def split_csv_sql(line: str) -> str:
    """:func:`split_csv` as SQL expression text over the expression ``line``."""
    decode = (f"CASE WHEN startswith(x, ',\"') THEN concat(replace(regexp_extract(x, r'{_QUOTED}', 1), "
              f"'\"\"', '\"'), regexp_extract(x, r'{_QUOTED}', 2)) ELSE substring(x, 2) END")
    return (f"CASE WHEN {line} = '' THEN CAST(array() AS ARRAY<STRING>) ELSE "
            f"transform(regexp_extract_all(concat(',', {line}), r'{FIELD_PATTERN}', 0), x -> {decode}) END")


def field_sql(fields: str, position: int) -> str:
    """1-based field of a split line as SQL text, ``''`` when the line is shorter."""
    return f"coalesce(try_element_at({fields}, {position}), '')"


def field(fields: Column, position: int) -> Column:
    """1-based field of a split line, ``''`` when the line is shorter."""
    return F.coalesce(F.try_element_at(fields, F.lit(position)), F.lit(""))
