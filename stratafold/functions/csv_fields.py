"""Strict parsing of the fields in a CSV record."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    when,
)

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_FIELD_PATTERN = r'[^",]*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|{_UNQUOTED_FIELD_PATTERN})'
_FIELD_CONTENT_PATTERN = (
    rf'\G,"?+((?<="){_QUOTED_CONTENT_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"?+'
)

# Required format for each type. A cast alone would also accept ' 7', '1e3' or '2023-1-5'.
_TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?",
}


def split_record(line_col: str, num_fields: int) -> Column:
    """Split a CSV line and strip outer quotes; null unless it has `num_fields` valid fields."""
    well_formed = col(line_col).rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}\z"
    )
    fields = regexp_extract_all(
        concat(lit(","), line_col), lit(_FIELD_CONTENT_PATTERN), 1
    )
    # Fast path: most lines have no quotes and can be split without a regex.
    unquoted_fields = split(line_col, ",")
    return when(col(line_col).contains('"'), when(well_formed, fields)).when(
        size(unquoted_fields) == num_fields, unquoted_fields
    )


def cast_field(field: Column, data_type: str) -> Column:
    """Cast a field from `split_record` to the SQL `data_type`; null if it is empty or invalid."""
    if data_type == "string":
        return when(field != "", replace(field, lit('""'), lit('"')))
    return when(
        field.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), field.try_cast(data_type)
    )
