"""Tests for the landing directory and CSV reader, using synthetic and often malformed files."""

from __future__ import annotations

import gzip
import re
from random import Random

import pytest

from ordermill.functions.text import MISSING_TOKENS
from ordermill.schema import FIELD_NAMES, HEADER_LINE, LANDED_LINES
from ordermill.session import session_settings
from ordermill.sources.csv_files import parse_csv_files, read_csv_files
from ordermill.sources.export import export_csv, read_export
from ordermill.sources.landing import write_landing_files
from ordermill.sources.literals import create_small_dataframe
from tests.support import (
    make_csv_line,
    make_landing_lines,
    july_date,
    order,
    create_orders_df,
    get_physical_plan,
    write_landing_file,
    values,
)

MALFORMED_FILES = {
    "no_bytes": [],
    "only_empty_lines": ["", "\r"],
    "header_lacks_a_name": [HEADER_LINE.replace("City", "city"), make_csv_line(1)],
    "header_repeats_a_name": [HEADER_LINE + ",City", make_csv_line(1) + ",x"],
    "quote_stays_open": [
        HEADER_LINE,
        make_csv_line(1, city='"Oakton'),
        make_csv_line(2),
    ],
    "text_after_quote": [
        HEADER_LINE,
        make_csv_line(1, city='"Oak"ton'),
        make_csv_line(2),
    ],
    "text_after_quote_on_next_line": [
        HEADER_LINE,
        make_csv_line(1, city='"Oak\nton" '),
    ],
    "too_few_fields": [
        HEADER_LINE,
        make_csv_line(1),
        make_csv_line(2).rpartition(",")[0],
    ],
    "too_many_fields": [HEADER_LINE, make_csv_line(1) + ","],
    "line_of_spaces": [HEADER_LINE, make_csv_line(1), " "],
    "key_missing": [HEADER_LINE, make_csv_line("")],
    "key_with_point": [HEADER_LINE, make_csv_line("1.0")],
    "quantity_too_large": [HEADER_LINE, make_csv_line(1, quantity=2**31)],
    "sales_no_number": [HEADER_LINE, make_csv_line(1, sales="$5")],
}


@pytest.fixture
def read(spark, landing, tmp_path):
    return lambda **options: read_csv_files(
        spark, [str(landing)], f"{tmp_path}/work", **options
    )


@pytest.mark.parametrize("lines_per_block", [1, 1000])
def test_rejects_malformed_files_without_affecting_valid_files(
    landing, read, lines_per_block
):
    for name, lines in MALFORMED_FILES.items():
        write_landing_file(landing, 2, name, *lines)
    write_landing_file(
        landing, 2, "sound", HEADER_LINE, make_csv_line(7, sales="NA", city='12" Oak""')
    )
    write_landing_file(landing, 2, "only_header", "", HEADER_LINE, "")

    result = read(lines_per_block=lines_per_block)

    assert values(result.files, "file_name", "status", "record_count") == sorted(
        [("sound", "ok", 1), ("only_header", "empty", 0)]
        + [(name, "malformed", None) for name in MALFORMED_FILES]
    )
    assert values(result.records, "row_id", "sales", "city") == [(7, None, '12" Oak""')]


@pytest.mark.parametrize(
    "lines_per_block, split_bytes", [(1, 10**6), (3, 2_000), (1000, 700)]
)
def test_parses_records_across_split_and_block_boundaries(
    spark, landing, read, lines_per_block, split_bytes
):
    rng = Random(lines_per_block)
    # Covers quoted lines that look like full records, and lines that close one quoted field
    # and open another.
    fragments = [
        "a",
        "é📦",
        "\\",
        ",",
        '"',
        "\n",
        "\r\n",
        "\r",
        "\n\n",
        ",\n",
        f"\n{make_csv_line(0)}\n",
    ]
    expected, expected_counts = [], []
    for name in ("one.csv", "two.csv"):
        lines = [f'\N{BYTE ORDER MARK}"a\n""note""",{HEADER_LINE},"\n"\r']
        for position in range(1, 41):
            texts = [
                "".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(4)
            ]
            first, city, state, last = (
                '"' + text.replace('"', '""') + '"' for text in texts
            )
            ending = rng.choice(["", "\r", "\n", "\r\n\r"])
            lines.append(
                f"{first},{make_csv_line(position, city=city, state=state)},{last}{ending}"
            )
            expected_fields = (
                None if text in MISSING_TOKENS else text for text in texts[1:3]
            )
            expected.append((name, position, position, *expected_fields))
        content = write_landing_file(landing, 2, name, *lines).read_bytes()
        expected_counts.append((name, len(content), content.count(b"\n") - 1, 40))

    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        result = read(lines_per_block=lines_per_block)

    assert (
        values(result.records, "file_name", "record_pos", "row_id", "city", "state")
        == expected
    )
    count_columns = ["byte_count", "raw_line_count", "record_count"]
    assert values(result.files, "file_name", *count_columns) == expected_counts


def parse_cities_brute_force(text: str) -> list[str | None] | None:
    """Parse CSV text character by character and return each record's city, or None if malformed."""
    records, fields, state = [], [""], "start"
    for char, next_char in zip(text, text[1:] + " "):
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char.strip('"')
        elif char + next_char == "\r\n":
            continue
        elif char == "\n":
            records += [fields] if fields != [""] or state == "closed" else []
            fields, state = [""], "start"
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "plain":
            fields[-1] += char if state == "closed" else ""
            state = "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain"
    if state == "quoted" or any(len(record) != len(FIELD_NAMES) for record in records):
        return None
    return [record[FIELD_NAMES.index("city")] or None for record in records[1:]]


def test_reader_matches_brute_force_parser_on_random_quoting(landing, read):
    rng, expected = Random(2), {}
    fragments = ["a", "📦", " ", '"', '""', '"a"', '"a,\n"', '"\n\n"', "\r"]
    for file_index in range(300):
        cities = ("".join(rng.choices(fragments, k=rng.randrange(3))) for _ in range(4))
        lines = (make_csv_line(1, city=city) for city in cities)
        path = write_landing_file(landing, 2, f"{file_index}.csv", HEADER_LINE, *lines)
        expected[path.name] = parse_cities_brute_force(path.read_bytes().decode())

    result = read(lines_per_block=2)

    actual = dict.fromkeys(values(result.malformed(), "file_name"))
    assert 50 < len(actual) < 250
    for name, _, city in values(result.records, "file_name", "record_pos", "city"):
        actual.setdefault(name, []).append(city)
    assert actual == expected


def test_part_files_preserve_content_and_file_name(spark, landing, read):
    names = [
        "",
        "_a",
        ".b",
        "../c",
        "d e+f%20[é]*.csv",
        "g._COPYING_",
        "h=1:2",
        "~41",
        "売" * 25,
    ]
    lines = [
        HEADER_LINE,
        make_csv_line(1, city='"Oak\n\nton"') + "\r",
        "",
        make_csv_line(2),
    ]
    ordered_rows = [
        row for name in names for row in make_landing_lines(2, name, *lines)
    ]
    lines_df = create_small_dataframe(spark, ordered_rows[::-1], LANDED_LINES)

    write_landing_files(lines_df, str(landing), lines_per_part=3)
    with pytest.raises(FileExistsError):
        write_landing_files(lines_df, str(landing))

    file_contents = [
        b"".join(part.read_bytes() for part in sorted(directory.glob("*/*.txt")))
        for directory in (landing / f"drop_date={july_date(2)}").iterdir()
    ]
    assert file_contents == ["".join(f"{line}\n" for line in lines).encode()] * len(
        names
    )
    assert values(read().records, "file_name", "city") == sorted(
        (name, city) for name in names for city in ("Oak\n\nton", "Oakton")
    )


def test_supports_file_names_exceeding_directory_name_limit(spark, landing, read):
    names = ["a.csv", "売" * 66 + ".c", "売" * 66 + ".d", "x" * 230 + "._COPYING_y"]
    lines = [
        row
        for name in names
        for row in make_landing_lines(2, name, HEADER_LINE, make_csv_line(1))
    ]
    write_landing_files(
        create_small_dataframe(spark, lines, LANDED_LINES), str(landing)
    )
    assert values(read().records, "file_name") == sorted(names)


def test_reports_invalid_utf8_lines_and_marks_unpartitioned_file_malformed(
    landing, read
):
    lines = [
        HEADER_LINE,
        make_csv_line(1),
        "",
        make_csv_line(2, city="Köln"),
        make_csv_line(3, city="Nîmes"),
    ]
    path = write_landing_file(landing, 2, "latin.csv", *lines)
    path.write_bytes(path.read_text().encode("latin-1"))
    write_landing_file(
        landing,
        2,
        "sound.csv",
        HEADER_LINE,
        make_csv_line(7, city="\N{REPLACEMENT CHARACTER}"),
    )
    (landing / "stray.csv").write_text(f"{HEADER_LINE}\n{make_csv_line(8)}\n")

    result = read(lines_per_block=2)

    assert values(result.records, "row_id") == [7]
    report = result.encoding_report()
    assert values(report, "status", "drop_date", "bad_lines", "first_bad_line") == [
        ("malformed", None, 0, None),
        ("not_utf8", july_date(2), 2, 4),
        ("ok", july_date(2), 0, None),
    ]


def test_stored_blocks_are_not_reshuffled(spark, landing, tmp_path):
    write_landing_file(
        landing, 2, "a.csv", HEADER_LINE, make_csv_line(1, city='"Oak\nton"')
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        records = parse_csv_files(spark, [str(landing)], f"{tmp_path}/work", 2).records
        exchange_inputs = re.findall(
            r"\) \w*Exchange\n(Input.*)", get_physical_plan(records)
        )
        assert exchange_inputs and not any(
            "content" in columns for columns in exchange_inputs
        )
        assert values(records, "city") == ["Oak\nton"]


def test_reads_compressed_files_and_skips_incomplete_uploads(landing, read):
    incomplete_path = write_landing_file(
        landing, 2, "_sales.csv", HEADER_LINE, make_csv_line(1)
    )
    incomplete_path.with_name("sales.csv.gz").write_bytes(
        gzip.compress(incomplete_path.read_bytes())
    )
    assert values(read().records, "file_name", "row_id") == [("sales.csv.gz", 1)]


def test_malformed_files_are_logged_by_name(landing, read, caplog):
    write_landing_file(landing, 2, "broken.csv", "nonsense")
    read().log_malformed()
    assert "2025-07-02: broken.csv" in caplog.text


def test_csv_export_round_trips_and_can_be_reingested(spark, landing, read):
    names = [
        " padded\t",
        'Desk, 24" "wide"',
        '"',
        "a\\",
        "two\nlines",
        "a\r\nb",
        "#1 📦",
    ]
    orders = create_orders_df(
        spark,
        *(order(row_id, product_name=name) for row_id, name in enumerate(names)),
        order(
            2**63 - 1,
            postal_code=None,
            discount=None,
            sales="-99999999.9999",
            profit="0.0001",
        ),
    )
    export_dir = str(landing / f"drop_date={july_date(2)}")

    export_csv(orders, export_dir)

    assert values(read_export(spark, export_dir), *FIELD_NAMES) == values(
        orders, *FIELD_NAMES
    )
    columns = ["row_id", "product_name", "postal_code"]
    assert values(read().records, *columns) == values(orders, *columns)
