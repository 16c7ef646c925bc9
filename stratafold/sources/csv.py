"""CSV export, fail-fast file reading, and per-line parsing that flags invalid records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, get, struct

from stratafold.functions.csv_fields import split_record, cast_field
from stratafold.sources.schemas import to_ddl

# RFC 4180 quoting, with whitespace preserved.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write `df` to a new folder of CSV files that round-trip through `read_csv`."""
    df.write.options(**_CSV_OPTIONS, header=header, lineSep="\n", emptyValue="").csv(
        path
    )


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    header: bool = True,
    line_ending: str = "\n",
) -> DataFrame:
    """Read CSV files with an explicit schema, failing on malformed records or a header mismatch.

    Empty fields are read as null. Quoted fields may span lines, so files are not splittable:
    prefer many files to one large one. The line ending is explicit because Spark would otherwise
    auto-detect it and normalize the line breaks inside quoted fields.
    """
    options = {"multiLine": True, "mode": "FAILFAST", "enforceSchema": False}
    reader = spark.read.schema(to_ddl(columns)).options(**_CSV_OPTIONS, **options)
    return reader.csv(path, header=header, lineSep=line_ending)


def parse_lines(
    lines: DataFrame, columns: Mapping[str, str], required: Sequence[str] = ()
) -> DataFrame:
    """Parse the CSV record in `raw_line` into typed `columns` and add an `accepted` flag.

    A line is rejected, and its parsed columns set to null, if it has invalid quoting, the wrong
    field count, a value that cannot be cast or a missing `required` value. Spark's built-in
    parser silently repairs such lines, which would let corrupt IDs into a table.
    """
    typed_cols = [
        cast_field(get("_fields", index), data_type).alias(name)
        for index, (name, data_type) in enumerate(columns.items())
    ]
    checks = [
        "_fields IS NOT NULL",
        *(f"_record.`{name}` IS NOT NULL" for name in required),
    ]
    checks += [
        f"(_record.`{name}` IS NOT NULL OR _fields[{index}] = '')"
        for index, (name, data_type) in enumerate(columns.items())
        if data_type != "string"
    ]
    return (
        lines.withColumn(
            "_fields", _evaluate_once(split_record("raw_line", len(columns)))
        )
        .withColumn("_record", _evaluate_once(struct(*typed_cols)))
        .withColumn("accepted", F.expr(" AND ".join(checks)))
        .withColumn("_record", F.expr("if(accepted, _record, NULL)"))
        .select(*lines.columns, "accepted", "_record.*")
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark does not inline it into each filter."""
    return explode(array(expr))
