"""Write pages to WARC archives with payload deduplication."""

import gzip
from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speedmend.llm.batches import limit_batch_bytes
from speedmend.llm.columns import null_as_empty
from speedmend.llm.warc_format import format_record, format_response, sha1_base32
from speedmend.operators.lookup import Lookup
from speedmend.sources import files

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_RECORD_BYTES = 1 << 24
_PAGES_PER_BATCH = 256


@dataclass(frozen=True)
class ArchiveLayout:
    """Options for serializing pages as WARC records.

    Payloads larger than `chunk_bytes` use chunked transfer encoding. Responses larger than `segment_bytes` are split
    into continuation records, which may span files, so a file never greatly exceeds `records_per_file * segment_bytes`.
    `date` is the capture timestamp written to each record.
    """

    chunk_bytes: int = 4096
    segment_bytes: int = 16384
    records_per_file: int = 65536
    compression_level: int = 1
    date: str = "1970-01-01T00:00:00Z"

    def __post_init__(self) -> None:
        if not (
            self.chunk_bytes > 0 and 0 < self.segment_bytes <= _MAX_RECORD_BYTES // 2
        ):
            raise ValueError(
                "chunks and segments must not be empty, and segments at most 8 MiB"
            )


def _record_id(page_id: int | None, digest: str, segment_number: int = 1) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}/{segment_number}').urn}>"


def _page_to_records(page: dict, layout: ArchiveLayout) -> Iterator[bytes]:
    page_id = page["page_id"]
    digest = sha1_base32(page["payload"])
    capture_headers = {
        "WARC-Date": layout.date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
    }
    headers = {
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if page["first_id"] not in (None, page_id):
        revisit_headers = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["first_id"], digest),
        }
        yield format_record(
            {"WARC-Type": "revisit"} | capture_headers | headers | revisit_headers, b""
        )
        return

    block = format_response(page["payload"], layout.chunk_bytes)
    segments = [
        block[start : start + layout.segment_bytes]
        for start in range(0, len(block), layout.segment_bytes)
    ]
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "WARC-Segment-Number": 1 if segments[1:] else None,
    }
    yield format_record(
        {"WARC-Type": "response"} | capture_headers | headers, segments[0]
    )
    for segment_number, segment in enumerate(segments[1:], 2):
        continuation_headers = {
            "WARC-Record-ID": _record_id(page_id, digest, segment_number),
            "WARC-Segment-Origin-ID": headers["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(segments) else None
            ),
        }
        yield format_record(
            {"WARC-Type": "continuation"} | capture_headers | continuation_headers,
            segment,
        )


def _compress_record(record: bytes, level: int) -> bytes:
    """Compress a record as a gzip member and drop the last byte.

    Spark's text writer supports every file system and commits only successful tasks, but it appends a separator to
    each row. The gzip member of a record under 16 MiB ends in a zero byte, so a NUL separator restores it.
    """
    if len(record) >= _MAX_RECORD_BYTES:
        raise ValueError("a page's address is too long for a record")
    return gzip.compress(record, level, mtime=0)[:-1]


def write_archives(
    pages_df: DataFrame, path: str, layout: ArchiveLayout = ArchiveLayout()
) -> None:
    """Write a record for each row (`page_id`, `url`, `html`) to `.warc.gz` files in a new directory.

    Among pages with identical payloads, the one with the lowest ID is written as a response and the rest as revisits
    referencing it. Unique payloads are not shuffled. Each record is a gzip member and identifies its page in `Page-ID`.

    A null `html` becomes an empty payload, a null `url` becomes about:blank, and a null `page_id` is omitted.
    Duplicate rows produce duplicate records. Empty input yields an empty archive. Other columns are ignored.
    """
    limit_batch_bytes(pages_df.sparkSession)
    payloads_df = pages_df.select(
        "page_id", "url", null_as_empty("html").cast("binary").alias("payload")
    )
    payloads_df = payloads_df.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    digests_df = payloads_df.groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("pages")
    )
    joined_df = Lookup.of(
        digests_df.where("pages > 1").drop("pages"), ["digest"]
    ).join_few(payloads_df, "left", skewed=True)

    def to_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PAGES_PER_BATCH):
                pages = batch.slice(start, _PAGES_PER_BATCH).to_pylist()
                records = (
                    record
                    for page in pages
                    for record in _page_to_records(page, layout)
                )
                yield pa.record_batch(
                    {
                        "line": [
                            _compress_record(record, layout.compression_level)
                            for record in records
                        ]
                    }
                )

    lines_df = (
        joined_df.drop("digest")
        .mapInArrow(to_lines, "line binary")
        .select(F.col("line").cast("string"))
    )
    lines_df.write.option("maxRecordsPerFile", layout.records_per_file).text(
        path, compression="none", lineSep="\0"
    )
    for name in files.list_names(pages_df.sparkSession, path):
        if name.endswith(".txt"):
            files.rename(
                pages_df.sparkSession,
                f"{path}/{name}",
                f"{path}/{name.removesuffix('.txt')}.warc.gz",
            )
