"""Read WARC archives, reassembling segmented records and decoding chunked HTTP bodies."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from speedmend.llm.batches import limit_batch_bytes
from speedmend.llm.warc_format import MAGIC, http_payload, parse_records, sha1_base32
from speedmend.operators.lookup import Lookup
from speedmend.workspace import materialize

# Maps column names to WARC header names.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "page-id",
    "refers_to_record": "warc-refers-to",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
}
_SEGMENT_FIELDS = {
    "origin_id": "warc-segment-origin-id",
    "number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(_FIELDS | _SEGMENT_FIELDS, pa.string()) | {"block": pa.binary()}
)
_PAYLOAD_TYPE = pa.struct({"payload": pa.binary(), "payload_digest": pa.string()})
_BATCH_BYTES = 1 << 22
_HEADER_BYTES = 512


def _read_file_fragments(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as ordered fragments in one partition, split at every possible record start.

    No file is ever fully loaded into memory. A payload can look like a record, so each file must be parsed from the
    beginning. Spark splits uncompressed files across tasks, so their fragments are repartitioned by file and sorted,
    which can spill to disk. Compressed files are never split across tasks.
    """

    def read_fragments(pattern: str) -> DataFrame:
        raw_df = spark.read.text(path, lineSep=MAGIC.decode(), pathGlobFilter=pattern)
        return raw_df.select(
            "_metadata.file_path",
            F.col("value").cast("binary"),
            "_metadata.file_block_start",
        )

    uncompressed_df = read_fragments("*.warc").withColumn(
        "place", F.monotonically_increasing_id()
    )
    sorted_df = uncompressed_df.repartition("file_path").sortWithinPartitions(
        "file_path", "file_block_start", "place"
    )
    return (
        read_fragments("*.warc.gz")
        .union(sorted_df.drop("place"))
        .drop("file_block_start")
    )


def _parse_files(
    batches: Iterator[pa.RecordBatch], segmented: bool
) -> Iterator[pa.RecordBatch]:
    """Parse file fragments, yielding only segment records if `segmented` is true and only the rest otherwise."""
    fragments = (
        (path, data.as_py())
        for batch in batches
        for path, data in zip(batch[0].to_pylist(), batch[1])
    )
    header_names = _FIELDS | _SEGMENT_FIELDS
    rows = []
    batch_bytes = 0
    for _, file_group in groupby(fragments, itemgetter(0)):
        for headers, block in parse_records(
            MAGIC + data if i else data for i, (_, data) in enumerate(file_group)
        ):
            if (_SEGMENT_FIELDS["number"] in headers) == segmented:
                rows.append(
                    {column: headers.get(name) for column, name in header_names.items()}
                    | {"block": block}
                )
                batch_bytes += len(block or b"") + _HEADER_BYTES
            if batch_bytes > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _reassemble_segments(segments_df: DataFrame) -> DataFrame:
    """Return one row per origin record with the first segment's headers, the ordered blocks and any `fault`."""
    number = F.col("number").try_cast("int")
    grouped_df = segments_df.groupBy(
        F.coalesce("origin_id", "record_id").alias("origin")
    ).agg(
        F.max(F.when(number == 1, F.struct(*_FIELDS))).alias("first"),
        F.max(F.col("total_length").try_cast("long")).alias("total_length"),
        F.sort_array(F.collect_set(F.struct(number.alias("number"), "block"))).alias(
            "parts"
        ),
    )
    parts = F.col("parts")
    length = F.aggregate(
        parts, F.lit(0).cast("long"), lambda acc, part: acc + F.octet_length(part.block)
    )
    fault = (
        F.when(length.isNull(), "truncated")
        .when(
            F.size(F.array_distinct(parts.number)) < F.size(parts),
            "conflicting_segments",
        )
        .when(
            F.isnull("total_length")
            | (parts.number != F.sequence(F.lit(1), F.size(parts))),
            "missing_segments",
        )
        .when(length != F.col("total_length"), "wrong_total_length")
    )
    header_cols = [
        F.col("origin" if name == "record_id" else f"first.{name}").alias(name)
        for name in _FIELDS
    ]
    return grouped_df.select(
        *header_cols, parts.block.alias("blocks"), fault.alias("fault")
    )


def _extract_payload(blocks: Column, is_http: Column) -> Column:
    @F.arrow_udf("payload binary, payload_digest string")
    def decode(block_lists: pa.Array, http_flags: pa.Array) -> pa.Array:
        def decode_row(
            parts: list[bytes] | None, http: bool
        ) -> tuple[bytes | None, str | None]:
            payload = parts and (
                http_payload(b"".join(parts)) if http else b"".join(parts)
            )
            return payload, None if payload is None else sha1_base32(payload)

        return pa.array(
            [
                decode_row(row.as_py(), http)
                for row, http in zip(block_lists, http_flags.to_pylist())
            ],
            _PAYLOAD_TYPE,
        )

    # Mark the UDF nondeterministic so a filter on `status` does not decode the payloads twice.
    return decode.asNondeterministic()(blocks, is_http)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the `.warc.gz` and `.warc` files at `path` into one row per logical record.

    Segments are grouped by origin record across all files, sorted and validated against the total length. For
    compressed files, only segments are shuffled. The archives are scanned twice: once for segments and once for
    unsegmented records. The columns are `record_id`, `record_type`, `url`, `date`, `page_id`, `refers_to_record`,
    `segments`, `payload` (the block, or the dechunked HTTP body), `payload_digest` (computed from it) and `status`.

    `status` is 'ok', 'wrong_digest', or an error that leaves the payload null: 'truncated', 'missing_segments',
    'conflicting_segments', 'wrong_total_length' or 'bad_framing'. Revisit payloads and missing headers are also null.
    Duplicate records are kept, but segments are deduplicated. Empty archives yield an empty DataFrame.
    """
    limit_batch_bytes(spark)
    fragments_df = _read_file_fragments(spark, path)
    schema = from_arrow_schema(_RECORD_SCHEMA)
    unsegmented_df = fragments_df.mapInArrow(
        lambda batches: _parse_files(batches, segmented=False), schema
    )
    segments_df = fragments_df.mapInArrow(
        lambda batches: _parse_files(batches, segmented=True), schema
    )
    fault = F.when(F.isnull("block"), "truncated").alias("fault")
    records_df = unsegmented_df.select(
        *_FIELDS, F.array("block").alias("blocks"), fault
    ).union(_reassemble_segments(segments_df))

    has_payload = F.isnull("fault") & ~F.col("record_type").eqNullSafe("revisit")
    is_http = F.lower("content_type").startswith("application/http")
    decoded_df = records_df.withColumn(
        "decoded", _extract_payload(F.when(has_payload, F.col("blocks")), is_http)
    )
    expected_digest = F.regexp_extract(
        F.upper("stated_digest"), "^SHA1:([A-Z2-7]{32})$", 1
    )
    status = (
        F.when(has_payload & F.isnull("decoded.payload"), "bad_framing")
        .when(
            (expected_digest != "")
            & (expected_digest != F.col("decoded.payload_digest")),
            "wrong_digest",
        )
        .otherwise(F.coalesce("fault", F.lit("ok")))
    )
    return decoded_df.select(
        "record_id",
        "record_type",
        "url",
        "date",
        F.col("page_id").try_cast("long").alias("page_id"),
        "refers_to_record",
        F.size("blocks").alias("segments"),
        "decoded.*",
        status.alias("status"),
    )


def index_captures(records_df: DataFrame) -> DataFrame:
    """Index response and revisit records, keeping `payload_bytes` and `payload_digest` but dropping the payload.

    A revisit inherits both from the response it references, and `refers_to` holds that response's page ID. If the
    response is missing or corrupt, these columns are null and the status is 'missing_response'.
    """
    captures_df = records_df.where(F.col("record_type").isin("response", "revisit"))
    index_df = materialize(
        captures_df.withColumn(
            "payload_bytes", F.octet_length("payload").cast("long")
        ).drop("payload")
    )
    responses_df = index_df.where("record_type = 'response'")
    revisits_df = index_df.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    originals_df = responses_df.where("status = 'ok'").selectExpr(
        "record_id AS refers_to_record",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    referenced_df = Lookup.of(
        revisits_df.select("refers_to_record").distinct(), ["refers_to_record"]
    ).join(originals_df)
    resolved_df = Lookup.of(referenced_df.distinct(), ["refers_to_record"]).join_skewed(
        revisits_df, "left"
    )
    status = F.when(F.isnull("payload_digest"), "missing_response").otherwise(
        F.col("status")
    )
    return responses_df.unionByName(
        resolved_df.withColumn("status", status), allowMissingColumns=True
    )
