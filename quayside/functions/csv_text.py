"""Parse and serialize CSV text stored in a column.

Spark's CSV reader applies one schema to all files and does not preserve record positions. These
expressions let each file keep its own header. All regex quantifiers are possessive, so matching
takes linear time and constant stack space regardless of cell length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"(?:[^"]++|"")*+"'
_CELL = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
# Plain text, a quoted cell, a literal quote within a cell, or a CR that is not a line ending.
_RECORD_FRAGMENT = rf'[^"\r\n]++|(?<![^,\n\uFEFF]){_QUOTED}|"|\r(?!\n|\z)'
_RECORD = rf"\G(?:\A\uFEFF)?+(?:\r?\n)*+((?:{_RECORD_FRAGMENT})++)"
# Matches up to a cell's unclosed opening quote, skipping complete quoted cells and literal quotes.
_UNCLOSED_QUOTE = rf'\A(?:[^"]++|(?<=[^,\uFEFF])"|{_QUOTED})*+"'
_ODD_QUOTES = r'(?<!")(?:"")*+"'


def split_records(text: Column) -> Column:
    """Split CSV text into records, including the header and skipping the BOM and empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 1)


def first_record(text: Column) -> Column:
    """Return the first record of ``split_records``, or null, without scanning the rest."""
    return F.nullif(F.regexp_extract(text, _RECORD, 1), F.lit(""))


def ends_in_quotes(line: Column, *, starts_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted cell, using the rules of ``split_records``."""
    return (F.concat(F.lit('"'), line) if starts_in_quotes else line).rlike(
        _UNCLOSED_QUOTE
    )


def can_close_quotes(line: Column) -> Column:
    """Check whether a line would close a quoted cell. A quote that is never closed is literal."""
    return line.rlike(_ODD_QUOTES)


def split_cells(record: Column) -> Column:
    """Split a record into cells, preserving any enclosing quotes."""
    quote_aware_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL})"), 1
    )
    return F.when(record.contains('"'), quote_aware_cells).otherwise(
        F.split(record, ",")
    )


def unquote(cell: Column) -> Column:
    """Unquote a cell. An empty cell becomes null, and a quoted empty cell an empty string."""
    unescaped = F.replace(
        F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.like('"%"'), unescaped).when(cell != "", cell)


def quote(value: Column) -> Column:
    """Encode a value as a CSV cell that round-trips through ``unquote``."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quotes = value.rlike(r'[",\r\n\uFEFF]') | (value == "")
    return F.when(needs_quotes, quoted).otherwise(F.coalesce(value, F.lit("")))


def join_cells(values: Column) -> Column:
    """Serialize an array of values as a CSV record."""
    return F.array_join(F.transform(values, quote), ",")
