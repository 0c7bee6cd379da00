"""Split CSV text into records and fields.

Spark's CSV reader is unsuitable for a directory of manual exports: it applies one header to every
file and does not expose a record's field count. Instead, record boundaries are found here. Spark's
parser handles records that match their file's header, and a regex splits only the remaining ones.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote opens a quoted section only at the start of a field; elsewhere it is a literal
# character. Possessive quantifiers avoid stack overflows and backtracking on long fields.
_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:{_OPEN_QUOTE}"?)?+{_UNQUOTED}'
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\n]){_OPEN_QUOTE}"?|"|\r(?!\n))++'
_TERMINATED_RECORD = rf'(?:[^"\n]*+\n|{_FIELD}(?:,{_FIELD})*+\r?\n)'
_BYTE_ORDER_MARK = "\ufeff"

# Spark's parser requires a fixed schema, so records are padded with empty fields to match it.
_PADDED_FIELDS = [f"field_{i}" for i in range(32)]
_PARSER_SCHEMA = ", ".join(f"{name} string" for name in [*_PADDED_FIELDS, "malformed"])
_PARSER_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "malformed"}
# Characters that the parser treats as end of line and end of input.
_LINE_END, _INPUT_END = "\uffff", "\0"


def split_records(document: Column) -> Column:
    """Split a document into records, header first, skipping empty lines and any byte-order mark."""
    return F.regexp_extract_all(strip_byte_order_mark(document), F.lit(_RECORD), 0)


def strip_byte_order_mark(document: Column) -> Column:
    """Remove the leading byte-order mark, if present."""
    has_bom = document.startswith(_BYTE_ORDER_MARK)
    return F.when(has_bom, F.substr(document, F.lit(2))).otherwise(document)


def first_record(text: Column) -> Column:
    """Return the first record in ``text``, or null if it contains only empty lines."""
    return F.regexp_substr(text, F.lit(_RECORD))


def parse_record(record: Column, num_fields: Column) -> Column:
    """Parse a record expected to have ``num_fields`` fields, using Spark's CSV parser."""
    padding = len(_PADDED_FIELDS) - num_fields
    padded = F.concat(record, F.repeat(F.lit(","), padding))
    can_parse = (
        (padding > 0) & ~record.contains(_LINE_END) & ~record.contains(_INPUT_END)
    )
    return F.when(can_parse, F.from_csv(padded, _PARSER_SCHEMA, _PARSER_OPTIONS))


def is_well_formed(parsed: Column) -> Column:
    """Return whether :func:`parse_record` found the expected field count and no unclosed quote."""
    return (
        parsed.isNotNull()
        & parsed["malformed"].isNull()
        & parsed[_PADDED_FIELDS[-1]].isNull()
    )


def parsed_values(parsed: Column) -> Column:
    """Return a well-formed record's values as a null-padded array. Empty values are also null."""
    return F.array(*(parsed[name] for name in _PADDED_FIELDS))


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving their quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), quoted_fields).otherwise(F.split(record, ","))


def unquote(field: Column) -> Column:
    """Strip enclosing quotes from a :func:`split_fields` field and unescape the quotes inside."""
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
        field
    )


def end_of_open_record(lines: Column) -> Column:
    """Return the first record's end offset if ``lines`` starts in quotes; -1 if unterminated."""
    return (
        F.length(
            F.regexp_extract(F.concat(F.lit('"'), lines), rf"\A{_TERMINATED_RECORD}", 0)
        )
        - 1
    )


def end_of_last_record(lines: Column, starts_in_quotes: bool) -> Column:
    """Return the end offset of the last terminated record in ``lines``; 0 or less if none."""
    text = F.concat(F.lit('"'), lines) if starts_in_quotes else lines
    return F.length(F.regexp_extract(text, rf"\A{_TERMINATED_RECORD}*+", 0)) - int(
        starts_in_quotes
    )
