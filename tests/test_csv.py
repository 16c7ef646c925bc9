"""Tests for CSV ingestion. The malformed lines in this module are synthetic."""

from datetime import datetime
from random import Random

import pytest
from py4j.protocol import Py4JJavaError

from stratafold import Sources, Table
from stratafold.cli import main
from stratafold.models import deliveries
from stratafold.queries import intake
from stratafold.sources.csv import parse_lines, read_csv, write_csv
from stratafold.sources.schemas import to_ddl
from tests.odd_tables import HIT_HEADER
from tests.support import connect_duckdb, make_df, sort_rows, make_source_df, rows_of


@pytest.fixture(params=["odd", "sample"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


def reference_split(line):
    """Split a CSV line into fields with a character-level state machine."""
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (char == '"') != (state == "closed"):
            raise ValueError("stray quote")
        else:
            fields[-1] += char
            state = "bare" if state in ("start", "bare") else "quoted"
    if state == "quoted":
        raise ValueError("unclosed quote")
    return fields


def reference_convert(text, dtype):
    if text == "" or dtype == "string":
        return text or None
    if dtype == "timestamp_ntz":
        value = datetime.strptime(
            text, "%Y-%m-%d %H:%M:%S" + (".%f" if "." in text else "")
        )
        is_valid = text.isascii() and value.isoformat(" ", "microseconds").startswith(
            text
        )
        is_valid = is_valid and len(text) >= 19
    else:
        value = int(text)
        limit = 2 ** (31 if dtype == "int" else 63)
        is_valid = (
            text.isascii() and text.lstrip("+-").isdigit() and -limit <= value < limit
        )
    if not is_valid:
        raise ValueError(text)
    return value


def reference_parse(line, columns, required_column):
    rejected_row = (False, *[None] * len(columns))
    if line is None:
        return rejected_row
    try:
        fields = zip(reference_split(line), columns.items(), strict=True)
        values = {
            name: reference_convert(text, dtype) for text, (name, dtype) in fields
        }
    except ValueError:
        return rejected_row
    return rejected_row if values[required_column] is None else (True, *values.values())


def test_parse_lines_matches_reference_parser_on_random_input(spark):
    rng = Random(5)
    columns = {"text": "string", "id": "bigint", "small": "int", "at": "timestamp_ntz"}
    numbers = ["1", '"-2"', "+007", "2147483647"] * 4 + [
        "",
        '""',
        "2147483648",
        str(2**63),
        " 1",
    ]
    numbers += [str(-(2**63)), "1e3", "1.0", "1\n", "٣", "-", "1_0"]
    timestamps = [
        "2023-01-05 17:04:09",
        '"2024-02-29 00:00:00.25"',
        "0001-01-01 00:00:00.000001",
        "",
    ]
    timestamps *= 4
    timestamps += [
        "2023-02-29 00:00:00",
        "2023-01-05 24:00:00",
        "2023-01-05 10:00:60",
        "2023-01-05",
    ]
    timestamps += [
        "2023-1-5 1:04:09",
        "2023-01-05 17:04:09.",
        "2023-01-05 17:04:09.1234567",
    ]
    timestamps += ["0000-01-01 00:00:00", "2023-01-05T17:04:09", "2023-01-05 17:04:09Z"]

    def make_text_field():
        text = "".join(rng.choices('"",a \\\n\U0001f3c0', k=rng.randrange(5)))
        return rng.choice([text, '"' + text.replace('"', '""') + '"'])

    lines = [None, "", ",,,", '"' + 'long "" ' * 50_000 + '",1,,']
    for _ in range(4000):
        fields = [
            make_text_field(),
            rng.choice(numbers),
            rng.choice(numbers),
            rng.choice(timestamps),
            "x",
        ]
        lines.append(",".join(fields[: rng.choice([3, 5, *[4] * 18])]))
    lines_df = make_df(spark, "number int, raw_line string", list(enumerate(lines)))
    expected = [
        (n, *reference_parse(line, columns, "id")) for n, line in enumerate(lines)
    ]
    assert 500 < sum(row[1] for row in expected) < 3500
    assert rows_of(
        parse_lines(lines_df, columns, ["id"]).drop("raw_line")
    ) == sort_rows(expected)


def test_teams_csv_load_matches_reference_parser(spark, folder):
    lines = connect_duckdb(folder).sql("FROM team_lines").fetchall()
    expected = [
        (n, *reference_parse(line, deliveries.TEAM_FIELDS, "team_id"))
        for n, line in lines
    ]
    assert rows_of(intake.teams_csv_load(spark, folder)) == sort_rows(expected)


def test_events_csv_load_matches_reference_parser(spark, folder):
    expected = [
        (
            line_id,
            file_name,
            *reference_parse(line, deliveries.HIT_FIELDS, "event_time"),
        )
        for line_id, file_name, line in connect_duckdb(folder)
        .sql("FROM event_lines")
        .fetchall()
        if line != HIT_HEADER
    ]
    assert rows_of(intake.events_csv_load(spark, folder)) == sort_rows(expected)


def test_load_is_idempotent_after_failure_between_table_writes(
    spark, warehouse, monkeypatch
):
    def make_lines_df(*file_names):
        lines = [HIT_HEADER, "1,2,h,/,2023-01-05 00:00:00", "1,2,h,/,never"]
        rows = [
            {"file_name": name, "raw_line": line}
            for name in file_names
            for line in lines
        ]
        rows_with_ids = [
            {"line_id": line_id, **row} for line_id, row in enumerate(rows)
        ]
        return make_source_df(spark, "event_lines", rows_with_ids)

    def fail_on_quarantine_append(table, rows, marks, original_append=Table.append):
        if table.spec is deliveries.REJECTED_HIT_LINES:
            raise KeyboardInterrupt
        original_append(table, rows, marks)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "append", fail_on_quarantine_append)
        deliveries.load_hit_lines(warehouse, make_lines_df("a"))

    def fail_on_hits_read(table, *args, original_read=Table.read):
        assert table.spec is not deliveries.DELIVERED_HITS
        return original_read(table, *args)

    with monkeypatch.context() as patch:
        patch.setattr(Table, "read", fail_on_hits_read)
        for _ in range(2):
            hits, quarantine = deliveries.load_hit_lines(
                warehouse, make_lines_df("a", "b")
            )
    assert hits.partitions == {"2023-01-05"}
    assert rows_of(hits.read().select("line_id", "file_name")) == [(1, "a"), (4, "b")]
    assert rows_of(quarantine.read()) == [
        (2, "a", "1,2,h,/,never"),
        (5, "b", "1,2,h,/,never"),
    ]


@pytest.mark.parametrize("header", [True, False])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, header):
    rng = Random(2)
    alphabet = '",\\\n\r \t#aé\U0001f3c0\x00\x1a\x85\u2028\ufeff'
    texts = ["".join(rng.choices(alphabet, k=n % 7)) for n in range(6000)]
    rows = list(zip(texts, range(len(texts)), [None, *reversed(texts)]))
    columns = {"first": "string", "number": "int", "second": "string"}
    write_csv(make_df(spark, to_ddl(columns), rows), f"{tmp_path}/x", header)
    expected = [(first or None, n, second or None) for first, n, second in rows]
    assert rows_of(read_csv(spark, f"{tmp_path}/x", columns, header)) == sort_rows(
        expected
    )


def test_malformed_file_leaves_table_unchanged(spark, warehouse, tmp_path, tiny_folder):
    write_csv(Sources(spark, tiny_folder).read("devices"), f"{tmp_path}/sound")
    table = deliveries.load_csv_folder(warehouse, "devices", f"{tmp_path}/sound")
    header = "device_id,browser_type\n"
    for index, text in enumerate(
        [header + "x,a", header + "1", header + "1,a,b", "id,name\n1,a"]
    ):
        (tmp_path / f"{index}.csv").write_text(text)
        with pytest.raises(Py4JJavaError):
            deliveries.load_csv_folder(warehouse, "devices", f"{tmp_path}/{index}.csv")
    assert warehouse.table(table.spec).version == 1


def test_cli_converts_headerless_csv_to_source_table(spark, tmp_path):
    (tmp_path / "teams.csv").write_bytes(
        b'3,7,1990,2020,AB,Owls,1990,"A, b",Barn,,o,m,c,\r\n' * 2
    )
    command = ["read-csv", "teams", f"{tmp_path}/teams.csv", "--no-header", "--crlf"]
    main(["--output", f"{tmp_path}/teams.parquet", *command])
    team = (
        7,
        3,
        1990,
        2020,
        "AB",
        "Owls",
        1990,
        "A, b",
        "Barn",
        None,
        "o",
        "m",
        "c",
        None,
    )
    assert rows_of(Sources(spark, str(tmp_path)).read("teams")) == [team, team]
