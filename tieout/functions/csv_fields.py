r"""Parsing of the legacy systems' CSV dialect, for records stored in a string column.

Fields are comma-delimited. A double-quoted field may contain commas, line feeds and quotes escaped
as ``\"``. Whitespace is not trimmed, and an empty field is null whether it is quoted or not.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    translate,
    when,
)

_QUOTED_FIELD = r'"(?:[^"\\]++|\\"?)*+"'
_FIELD_AFTER_COMMA = rf",({_QUOTED_FIELD}(?=,|\z)|[^,]*+)"
_WELL_FORMED_FIELD = rf'(?:{_QUOTED_FIELD}|(?!")[^,\n]*+)'
_WELL_FORMED_RECORD = rf"^{_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD})*+\z"


def split_raw_fields(record: Column) -> Column:
    """Split a record into an array of fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), record), lit(_FIELD_AFTER_COMMA)
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field from ``split_raw_fields``, returning null if it is empty."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('\\"'), lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(~field.isin("", '"', '""'), when(is_quoted, unquoted).otherwise(field))


def sanitize_quoting(record: Column) -> Column:
    """Make a record safe to write to a CSV file.

    An unclosed quote would consume subsequent records and an unquoted line feed would split the
    record, so quotes and line feeds in malformed records are replaced with spaces.
    """
    return when(record.rlike(_WELL_FORMED_RECORD), record).otherwise(
        translate(record, '"\n', "  ")
    )
