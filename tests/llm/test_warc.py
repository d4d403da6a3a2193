"""Test WARC round trips and the handling of synthetic, deliberately corrupted archives."""

import base64
import gzip
import hashlib
import zlib
from random import Random

import pytest

from speedmend.llm.queries import archived_pages, read_table
from speedmend.llm.warc_format import decode_chunks, format_record, parse_records
from speedmend.llm.warc_reader import index_captures, read_archives
from speedmend.llm.warc_writer import ArchiveLayout, write_archives
from tests.frames import make_df, setting, collect_sorted

PAGES_SCHEMA = "page_id bigint, url string, html string, payload int"
TINY_LAYOUT = ArchiveLayout(chunk_bytes=7, segment_bytes=100, records_per_file=3)


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_segment_record(
    origin_id: str, segment_number: int, block: bytes, total_length: int | None = None
) -> bytes:
    initial_headers = {"WARC-Type": "resource", "WARC-Record-ID": origin_id}
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Record-ID": f"{origin_id}{segment_number}",
        "WARC-Segment-Origin-ID": origin_id,
    }
    segment_headers = {
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total_length,
    }
    return format_record(
        (initial_headers if segment_number == 1 else continuation_headers)
        | segment_headers,
        block,
    )


@pytest.mark.parametrize(
    ("body", "payload"),
    [
        (
            b"2\r\nab\r\nA;name=value\r\n0\r\n\r\n56789\r\n0\r\nTrailer: x\r\n\r\n",
            b"ab0\r\n\r\n56789",
        ),
        (b"0\r\n\r\n", b""),
        (b"1\na\n0\n", b"a"),
        (b"2\r\nab\r\n", None),
        (b"3\r\nab\r\n0\r\n\r\n", None),
        (b"ffffffffffffffffffff\r\nab", None),
        (b"-1\r\n", None),
    ],
)
def test_decodes_chunked_transfer_encoding(body, payload):
    assert decode_chunks(body) == payload


@pytest.mark.parametrize("piece_bytes", [1, 7, 10_000])
def test_parser_handles_any_buffer_size_and_recovers_after_corruption(piece_bytes):
    inner_record = format_record({"Name": "inner"}, b"x")
    bad_length_record = format_record({"Name": "bad"}, b"12345").replace(
        b"Length: 5", b"Length: 2"
    )
    data = (
        b"junk"
        + format_record({"Name": "a\r\n\tb"}, inner_record)
        + bad_length_record
        + inner_record
        + inner_record[:-5]
    )
    records = parse_records(
        data[offset : offset + piece_bytes]
        for offset in range(0, len(data), piece_bytes)
    )
    actual = [(headers["name"], block) for headers, block in records]
    assert actual == [
        ("a b", inner_record),
        ("bad", None),
        ("inner", b"x"),
        ("inner", None),
    ]


def test_segments_are_reassembled_across_files_and_validated(spark, tmp_path):
    valid_segments = [
        make_segment_record(
            "whole", number, b"%d," % number, 27 if number == 12 else None
        )
        for number in range(1, 13)
    ]
    response_headers = {"WARC-Type": "response", "Content-Type": "application/http"}
    records = [
        *valid_segments,
        valid_segments[3],
        *[make_segment_record("gap", 1, b"a"), make_segment_record("gap", 3, b"c", 2)],
        *[
            make_segment_record("endless", 1, b"a"),
            make_segment_record("endless", 2, b"b"),
        ],
        make_segment_record("headless", 2, b"b", 1),
        *[
            make_segment_record("short", 1, b"a"),
            make_segment_record("short", 2, b"b", 3),
        ],
        *[
            make_segment_record("twice", 1, b"a"),
            make_segment_record("twice", 2, b"b", 2),
            make_segment_record("twice", 2, b"c", 2),
        ],
        format_record(
            response_headers | {"WARC-Record-ID": "frame"},
            b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\nzz",
        ),
        format_record(
            {
                "WARC-Record-ID": "digest",
                "WARC-Payload-Digest": f"sha1:{sha1_base32(b'x')}",
            },
            b"y",
        ),
        format_record(
            {
                "WARC-Type": "revisit",
                "WARC-Record-ID": "orphan",
                "WARC-Refers-To": "frame",
            },
            b"",
        ),
    ]
    Random(0).shuffle(records)
    truncated_record = format_record({"WARC-Record-ID": "cut"}, b"abcdef")[:-7]
    (tmp_path / "one.warc").write_bytes(b"".join(records[::2]) + truncated_record)
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    records_df = read_archives(spark, str(tmp_path))
    assert collect_sorted(records_df, "record_id", "status", "string(payload)") == [
        ("cut", "truncated", None),
        ("digest", "wrong_digest", "y"),
        ("endless", "missing_segments", None),
        ("frame", "bad_framing", None),
        ("gap", "missing_segments", None),
        ("headless", "missing_segments", None),
        ("orphan", "ok", None),
        ("short", "wrong_total_length", None),
        ("twice", "conflicting_segments", None),
        ("whole", "ok", "1,2,3,4,5,6,7,8,9,10,11,12,"),
    ]
    captures = collect_sorted(index_captures(records_df), "record_id", "status")
    assert captures == [("frame", "bad_framing"), ("orphan", "missing_response")]


@pytest.mark.parametrize("split_bytes", [101, 997])
def test_uncompressed_files_round_trip_across_input_splits(
    spark, tmp_path, split_bytes
):
    rng = Random(0)
    nested_record = format_record({"WARC-Record-ID": "nested"}, b"WARC/WARC/")
    blocks = {
        f"{index:02}": rng.randbytes(index * 7) + nested_record * (index % 3)
        for index in range(24)
    }
    records = [
        format_record({"WARC-Record-ID": record_id}, block)
        for record_id, block in blocks.items()
    ]
    for file_index in range(3):
        (tmp_path / f"{file_index}.warc").write_bytes(b"".join(records[file_index::3]))
    with setting("spark.sql.files.maxPartitionBytes", str(split_bytes)):
        assert collect_sorted(
            read_archives(spark, str(tmp_path)), "record_id", "payload"
        ) == list(blocks.items())


def test_edge_case_pages_round_trip_and_duplicates_refer_to_lowest_page_id(
    spark, tmp_path, no_broadcasts
):
    warc_like_html = (
        "é😀\0\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n" * 20 + "WARC/"
    )
    rows = [
        (9, "a\r\nb", warc_like_html, 1),
        (3, None, warc_like_html),
        (5, "u", None),
        (6, "u", ""),
        (None, "u", "x"),
        (8, "u", warc_like_html),
    ]
    write_archives(
        make_df(PAGES_SCHEMA, [*rows, rows[0]]), f"{tmp_path}/out", TINY_LAYOUT
    )
    records_df = read_archives(spark, f"{tmp_path}/out")
    responses = collect_sorted(
        records_df.where("record_type = 'response'"),
        "page_id",
        "url",
        "string(payload)",
        "segments > 9",
    )
    assert responses == [
        (None, "u", "x", False),
        (3, "about:blank", warc_like_html, True),
        (5, "u", "", False),
    ]
    revisits_df = index_captures(records_df).where("record_type = 'revisit'")
    original_capture = (
        3,
        len(warc_like_html.encode()),
        sha1_base32(warc_like_html.encode()),
    )
    expected = [
        (6, "u", 5, 0, sha1_base32(b"")),
        (8, "u", *original_capture),
        (9, "a%0D%0Ab", *original_capture),
        (9, "a%0D%0Ab", *original_capture),
    ]
    assert (
        collect_sorted(
            revisits_df,
            "page_id",
            "url",
            "refers_to",
            "payload_bytes",
            "payload_digest",
        )
        == expected
    )


def test_large_page_is_written_with_one_gzip_member_per_record(spark, tmp_path):
    html = "".join(map(str, range(600_000)))
    write_archives(
        make_df(PAGES_SCHEMA, [(1, "u", html)]),
        f"{tmp_path}/out",
        ArchiveLayout(records_per_file=100),
    )
    member_count = 0
    for path in tmp_path.glob("out/*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            record = decompressor.decompress(remaining)
            assert (
                decompressor.eof
                and record.startswith(b"WARC/1.1\r\n")
                and record.endswith(b"\r\n\r\n")
            )
            remaining = decompressor.unused_data
            member_count = member_count + 1
    assert member_count > 200
    assert collect_sorted(
        read_archives(spark, f"{tmp_path}/out"), "segments", "string(payload)"
    ) == [(member_count, html)]


def test_handles_empty_input(spark, tmp_path):
    make_df(PAGES_SCHEMA, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).collect() == []


def test_sample_pages_round_trip(spark, sample_folder):
    first_id_by_html, expected = {}, []
    for page_id, html in collect_sorted(
        read_table(spark, sample_folder, "pages"), "page_id", "html"
    ):
        first_id = first_id_by_html.setdefault(html, page_id)
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (
                page_id,
                len(html.encode()),
                sha1_base32(html.encode()),
                *type_and_reference,
                "ok",
            )
        )
    assert (
        collect_sorted(archived_pages(spark, sample_folder).drop("segments"))
        == expected
    )
