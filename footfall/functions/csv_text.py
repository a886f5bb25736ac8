"""Split CSV text (RFC 4180) into arrays of records and fields.

Spark's CSV reader matches columns by position, so a single read can't handle files with different headers.
These expressions split the text instead, so that columns can be resolved against each file's own header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT_PATTERN = r'(?:[^"]+|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n\uFEFF]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_VALUE_PATTERN = rf',"?+((?<="){_QUOTED_CONTENT_PATTERN}|[^,]*+)"?+[^,]*+'


def split_records(text: Column) -> Column:
    """Split a file into records, header first. Keeps quoted line breaks; drops blank lines and any byte-order mark."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a record into field values, with null for empty fields. Backslash is not an escape character."""
    values = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_VALUE_PATTERN), 1
    )
    return F.transform(
        values,
        lambda value: F.when(value != "", F.replace(value, F.lit('""'), F.lit('"'))),
    )
