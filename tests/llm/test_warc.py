"""Tests for WARC round trips and record recovery from synthetically corrupted files."""

import gzip
import random
from io import BytesIO
from itertools import accumulate, pairwise

import pytest

from tests.llm.support import generate_prose, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows, table
from tillscope.llm.warc import quarantine_corrupt_segments, read_warc, write_warc
from tillscope.llm.warc_records import TolerantWarcReader, FileSegment, serialize_record

CAPTURE_DATE = "2025-04-08T00:00:00Z"
PAGES_SCHEMA = "page_id long, url string, html string"


def record(block: bytes, packed: bool = False) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test:1>",
        "WARC-Date": CAPTURE_DATE,
    }
    serialized = serialize_record(headers, block)
    return gzip.compress(serialized, mtime=0) if packed else serialized


def recover_segments(data: bytes, max_record_bytes: int = 1 << 20) -> list[FileSegment]:
    segments = list(
        TolerantWarcReader(BytesIO(data), len(data), max_record_bytes).stretches(
            0, len(data)
        )
    )
    assert [0, *(segment.end for segment in segments)] == [
        *(segment.start for segment in segments),
        len(data),
    ]
    return segments


def get_record_blocks(segments: list[FileSegment]) -> list[bytes | None]:
    return [
        segment.records[0].block if segment.records else None for segment in segments
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_truncated_record_does_not_affect_adjacent_records(packed):
    first, middle, last = (
        record(block, packed) for block in (b"first", b"middle" * 9, b"last")
    )
    for length in range(1, len(middle)):
        segments = recover_segments(first + middle[:length] + last)
        assert get_record_blocks(segments) == [b"first", None, b"last"], length
        assert segments[1][:2] == (len(first), len(first) + length)
        assert get_record_blocks(recover_segments(first + middle[:length])) == [
            b"first",
            None,
        ]


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (record(b"abc").replace(b"abc", b"abd"), "wrong block digest"),
        (record(b"abc").replace(b"Length: 3", b"Length: 2"), "wrong content length"),
        (record(b"abc").replace(b"Length: 3", b"Length: 99999"), "record cut short"),
        (
            record(b"abc").replace(b"WARC-Date", b"Day"),
            "mandatory field missing or invalid",
        ),
        (record(b"abc", True)[:-8] + bytes(8), "gzip member corrupt"),
        (record(bytes(2 << 20), True), "larger than max_record_bytes"),
        (b"noise \x1f\x8b\x08 WARC/1.0\r\n" * 2000, "no version line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_validation_failure_yields_one_corrupt_segment_with_reason(damaged, reason):
    segments = recover_segments(damaged + record(b"after", packed=True))
    assert [(segment.start, segment.damage) for segment in segments] == [
        (0, reason),
        (len(damaged), None),
    ]


def test_parses_multi_record_gzip_member_and_folded_header():
    folded_record = record(b"one").replace(
        b"resource", b"resource\r\nNote: about\r\n\tWARC/1.0"
    )
    (segment,) = recover_segments(gzip.compress(folded_record + record(b"two")))
    assert [warc_record.block for warc_record in segment.records] == [b"one", b"two"]
    assert segment.records[0].fields["note"] == "about WARC/1.0"


@pytest.mark.parametrize("split_bytes", [700, 1 << 20])
def test_split_size_does_not_affect_records_or_corrupt_segments(
    spark, tmp_path, split_bytes
):
    nested_records = record(b"inner") * 9
    parts = [
        record(b"a"),
        b"?" * 1500,
        record(nested_records),
        record(b"b", True),
        record(b"c")[:-3],
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/_é 1.warc").write_bytes(b"".join(parts))
    (tmp_path / "in/empty.warc").touch()
    segments_df = read_warc(spark, str(tmp_path / "in"), split_bytes)
    records_df = quarantine_corrupt_segments(segments_df, str(tmp_path / "gaps"))

    byte_ranges = [
        (start, end - start)
        for start, end in pairwise(accumulate(map(len, parts), initial=0))
    ]
    assert_rows_equal(
        records_df.select("offset", "length", "payload"),
        [
            (*byte_ranges[0], b"a"),
            (*byte_ranges[2], nested_records),
            (*byte_ranges[3], b"b"),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "gaps")).drop("file"),
        [(*byte_ranges[1], "no version line"), (*byte_ranges[4], "record cut short")],
    )


@pytest.mark.parametrize(("gzip_level", "min_revisit_bytes"), [(1, 0), (None, 1)])
def test_round_trip_preserves_pages(spark, tmp_path, gzip_level, min_revisit_bytes):
    long_html = generate_prose(random.Random(22), 100_000)
    warc_like_html = "é\r\n\r\nWARC/1.1\r\n"
    pages = [
        *(
            (page_id, f"http://example.org/{page_id}", warc_like_html)
            for page_id in (1, 7, 3, None)
        ),
        *(
            (10, None, None),
            (11, "", ""),
            (12, "http://example.org/a b\r\nX: y", long_html),
        ),
        *[(13, "http://example.org/WARC/1.1", "twice")] * 2,
    ]
    pages_df = with_conflicting_columns(table(spark, PAGES_SCHEMA, pages))
    output_dir = str(tmp_path / "out")
    assert (
        write_warc(
            pages_df,
            output_dir,
            CAPTURE_DATE,
            min_revisit_bytes,
            gzip_level,
            file_bytes=900,
        )
        == 9
    )
    assert len(list((tmp_path / "out").glob("pages-*"))) > 2

    records = [
        (dict(row[-2]), row[-1]) for row in collect_rows(read_warc(spark, output_dir))
    ]
    page_id_by_record_id = {
        headers["warc-record-id"]: headers.get("x-page-id") for headers, _ in records
    }
    assert len(records) == 9
    assert {
        headers.get("x-page-id"): (
            page_id_by_record_id.get(headers.get("warc-refers-to")),
            payload.decode(),
        )
        for headers, payload in records
    } == {
        **dict.fromkeys(["1", "3", None], ("7", "")),
        "7": (None, warc_like_html),
        "10": (None if min_revisit_bytes else "11", ""),
        "11": (None, ""),
        "12": (None, long_html),
        "13": (None, "twice"),
    }
    urls = {headers["warc-target-uri"] for headers, _ in records}
    assert {"about:blank", "http://example.org/a%20b%0D%0AX:%20y"} <= urls
    with pytest.raises(FileExistsError):
        write_warc(pages_df, output_dir, CAPTURE_DATE)


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_warc(table(spark, PAGES_SCHEMA, []), str(tmp_path), CAPTURE_DATE) == 0
    assert read_warc(spark, str(tmp_path)).isEmpty()
