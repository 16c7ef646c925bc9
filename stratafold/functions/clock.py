"""Parsing of playing time in minutes:seconds format."""

# `M` or `M:S`, where either part may have a fraction: 34, 34:07, 34.000000:07.
_CLOCK_PATTERN = r"\A[0-9]+(\.[0-9]+)?(:[0-9]+(\.[0-9]+)?)?\z"


def minutes_sql(clock_col: str, seconds_per_minute: int = 60) -> str:
    """Return a SQL expression that converts `clock_col` to minutes, or null if it is malformed."""
    minutes = f"CAST(substring_index(`{clock_col}`, ':', 1) AS DOUBLE)"
    after_colon = f"CAST(substring_index(`{clock_col}`, ':', -1) AS DOUBLE)"
    seconds = f"if(contains(`{clock_col}`, ':'), {after_colon}, 0)"
    return f"if(`{clock_col}` RLIKE r'{_CLOCK_PATTERN}', {minutes} + {seconds} / {seconds_per_minute}, NULL)"
