"""Test that reading large CSV files in parallel splits matches Spark's unsplit multiline read."""

import csv
import gzip
import io
import random

import pytest

from clickvalue.operators.hits import funnel_sessions
from clickvalue.sources import csv_records
from clickvalue.sources.csv_files import export_csv, read_csv
from clickvalue.sources.csv_records import detect_csv_layout, read_lines
from clickvalue.streaming.funnel import ingest_incremental
from tests.builders import make_raw_session, raw_sessions
from tests.support import assert_same_rows

HEADER_COLUMNS = ["text", "id", "last"]
TEXT_FRAGMENTS = [
    "\n",
    "\n",
    "\n\n",
    "\r\n",
    '"',
    '""',
    ",",
    '",',
    ',"',
    "é€",
    " ",
    "word",
    "#",
    "\\",
]


@pytest.fixture(autouse=True)
def small_splits(configure) -> None:
    configure("spark.sql.files.maxPartitionBytes", "900")
    configure("spark.sql.files.openCostInBytes", "0")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")


def export(
    seed: int,
    fragments: list[str] = TEXT_FRAGMENTS,
    line_end: str = "\n",
    longest: int = 1500,
) -> bytes:
    """Generate synthetic CSV content. By default, one record spans several splits."""
    rng, buffer = random.Random(seed), io.StringIO()
    sizes = [*(rng.randint(1, 6) for _ in range(100)), longest, 2]
    rows = [
        ["".join(rng.choices(fragments, k=k)), n, rng.choice(fragments)]
        for n, k in enumerate(sizes)
    ]
    csv.writer(buffer, lineterminator=line_end).writerows([HEADER_COLUMNS, *rows])
    return buffer.getvalue().encode()


def read_csv_unsplit(spark, path):
    options = {"header": True, "escape": '"', "nullValue": "\0", "multiLine": True}
    return spark.read.options(**options).csv(
        str(path), "text string, id int, last string"
    )


def test_multiline_file_is_split_across_partitions(spark, configure, tmp_path):
    (tmp_path / "export.csv").write_bytes(export(0))
    result_df = read_csv(spark, str(tmp_path), {"id": "int"})
    # Changing the split size must not invalidate the layout detected in the first pass.
    configure("spark.sql.files.maxPartitionBytes", "777")
    assert_same_rows(result_df, read_csv_unsplit(spark, tmp_path))
    partition_counts = (
        result_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(count for _, count in partition_counts) == 102
        and max(count for _, count in partition_counts) < 60
    )


def test_selects_reader_by_file_layout(spark, tmp_path, monkeypatch, caplog):
    monkeypatch.setattr(csv_records, "MAX_PIECE_BYTES", 700)
    files = {
        "one record a line.csv": export(1, ['"', ",", "word"], longest=9),
        "windows.csv": b"\xef\xbb\xbf"
        + export(2, line_end="\r\n", longest=9)
        + b"\r\n\r\n",
        "returns.csv": export(3, ["a\rb", "word"], longest=9).rstrip(),
        "packed.csv.gz": gzip.compress(export(4)),
        "stray quotes.csv": export(5, longest=9)
        + b'5" disk,1,a\n"x\ny",2,b\n7" disk,3,c\n',
        "huge record.csv": export(6),
        "header only.csv": b"text,id,last\n",
        "empty.csv": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    layout = detect_csv_layout(read_lines(spark, str(tmp_path)), HEADER_COLUMNS)
    assert (len(layout.by_line), len(layout.whole), layout.records.count()) == (
        2,
        2,
        3 * 102,
    )
    assert_same_rows(
        read_csv(spark, str(tmp_path), {"id": "int"}), read_csv_unsplit(spark, tmp_path)
    )
    assert "2 CSV files are irregular" in caplog.text


@pytest.mark.parametrize(
    ("other", "message"),
    [
        (b'last,id,text\n"a\nb",1,c\n', "FAILED_READ_FILE"),
        (b'text,id,last\n"a\nb",1\n', "MALFORMED"),
    ],
)
def test_invalid_header_or_record_raises_despite_column_pruning(
    spark, tmp_path, other, message
):
    (tmp_path / "a.csv").write_bytes(export(7, longest=9))
    (tmp_path / "b.csv").write_bytes(other)
    with pytest.raises(Exception, match=message):
        read_csv(spark, str(tmp_path), {}).select("id").collect()


def test_streaming_ingestion_splits_input_files(spark, tmp_path):
    hits = "[\n{'page': {'pagePath': \"/it's\"}},\n{'type': 'PAGE'}]"
    raw_df = raw_sessions(
        spark, *(make_raw_session(f"{n:03d}", hit_list=hits) for n in range(40))
    )
    input_dir = export_csv(raw_df.coalesce(1), str(tmp_path), "inbox")
    result_df = ingest_incremental(spark, input_dir, str(tmp_path))
    assert len(result_df.inputFiles()) > 3
    assert_same_rows(result_df, funnel_sessions(raw_df))
