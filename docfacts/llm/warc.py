"""Write and read WARC 1.1 archives through a table of record chunks.

The chunk table has one row ``(record_id, chunk_no, is_last, header, http_head, data)`` per payload
chunk, so neither the writer nor the reader holds a whole record in memory. The reader adds
``bytes_so_far`` and ``digest_so_far``, the cumulative payload size and SHA-256 at the end of the chunk.
The last chunk therefore describes the whole record, and no aggregation across chunks is needed.
"""

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import unquote

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfacts.functions.binding import with_column_no_pushdown
from docfacts.llm.batches import map_rows
from docfacts.llm.corpus import byte_chunks
from docfacts.llm.task_files import create_new_folder, new_file, open_file
from docfacts.operators.joins import broadcast_lookup_join, lookup_join
from docfacts.sources.scratch import materialize

CHUNK_BYTES = 2**20
MIN_REVISIT_BYTES = 100

_MAX_HEADER_BYTES = 16 * 2**20
_GZIP_LEVEL = 3
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK_COLUMNS = "record_id", "chunk_no", "is_last", "header", "http_head", "data"
_READ_SCHEMA = (
    "file string, record_id string, chunk_no int, is_last boolean, header string, http_head binary,"
    " data binary, bytes_so_far long, digest_so_far string, error string"
)


def build_page_chunks(
    pages: DataFrame,
    capture_time: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build a chunk table with one WARC record per ``(page_id, url, html)`` row.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID becomes a
    response record, and the others become revisit records without a payload. A row with a null ID is
    always a response. Duplicate rows produce duplicate records. Only digests are shuffled, unless
    there are too many duplicated digests to broadcast.

    ``capture_time`` defaults to now. Null HTML becomes an empty payload, and a null URL is written as
    ``about:blank``. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    df = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), payload
    )
    df = with_column_no_pushdown(df, "digest", F.sha2("payload", 256))
    by_digest = df.filter(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    id_ranges = by_digest.agg(
        F.min("page_id").alias("original"), F.max("page_id").alias("last")
    )
    originals = materialize(
        id_ranges.filter(F.col("original") < F.col("last")).drop("last"), "originals"
    )

    def build_record_id(page_key: Column) -> Column:
        id_hash = F.md5(F.concat_ws(" ", page_key, "digest"))
        return F.regexp_replace(
            id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    is_revisit = F.coalesce(F.col("page_id") > F.col("original"), F.lit(False))
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    http_head = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.length("payload"),
    )
    target_uri = F.coalesce(F.make_valid_utf8("url"), F.lit("about:blank"))
    for char in "\t\n\r ":
        target_uri = F.replace(target_uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    header_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(
            f"{(capture_time or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": target_uri,
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, build_record_id(F.col("original"))),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_head) + F.length(body),
    }
    header_lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in header_fields.items()
    )
    records = (
        broadcast_lookup_join(df, originals, ["digest"])
        .withColumn(
            "record_id",
            build_record_id(F.coalesce(F.col("page_id").cast("string"), target_uri)),
        )
        .withColumn(
            "header",
            F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines, F.lit("\r\n")),
        )
        .withColumns({"http_head": http_head.cast("binary"), "n_bytes": F.length(body)})
    )
    chunks = records.select(
        "*", F.posexplode(byte_chunks(body, chunk_bytes)).alias("chunk_no", "data")
    )
    is_last = (F.col("chunk_no") + 1).cast("long") * chunk_bytes >= F.col("n_bytes")
    return chunks.withColumn("is_last", is_last).select(*_CHUNK_COLUMNS)


def write_archives(chunks: DataFrame, folder: str) -> None:
    """Stream each partition of a chunk table to a ``.warc.gz`` file in a new folder, without a shuffle.

    A record's chunks must be contiguous and in order, as produced by ``build_page_chunks`` and
    ``read_chunks``. Each record is a separate gzip member. The Parquet table ``_index`` stores each
    record's file, offset and size; it is complete only when the archives are. Empty partitions
    produce no archive.
    """
    output_dir = create_new_folder(chunks.sparkSession, folder)

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        if (first_row := next(rows, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():08d}.warc.gz"
        expected_chunk = None
        with new_file(f"{output_dir}/{file_name}") as stream:
            for record_id, chunk_no, is_last, header, http_head, data in chain(
                [first_row], rows
            ):
                if (record_id, chunk_no) != (expected_chunk or (record_id, 0)):
                    raise ValueError(f"chunk {chunk_no} of {record_id} is out of order")
                if chunk_no == 0:
                    offset, compressor = stream.tell(), zlib.compressobj(
                        _GZIP_LEVEL, wbits=31
                    )
                    stream.write(compressor.compress(header.encode() + http_head))
                stream.write(compressor.compress(data))
                expected_chunk = None if is_last else (record_id, chunk_no + 1)
                if is_last:
                    stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
                    yield record_id, file_name, offset, stream.tell() - offset
            if expected_chunk:
                raise ValueError(f"{record_id} lacks its last chunk")

    index = map_rows(
        chunks.select(*_CHUNK_COLUMNS),
        write_partition,
        "record_id string, file string, offset long, size long",
    )
    index.write.parquet(f"{folder}/_index")


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files in a folder into a chunk table with a ``file`` column.

    A corrupt file yields the chunks before the corruption, then one row with only ``file`` and ``error``.
    """

    def read_partition(paths: Iterator[tuple]) -> Iterator[tuple]:
        for (path,) in paths:
            with open_file(unquote(path)) as raw:
                stream = io.BufferedReader(raw, 2**20)
                try:
                    for chunk in _iter_chunks(
                        gzip.open(stream) if path.endswith(".gz") else stream,
                        chunk_bytes,
                    ):
                        yield path, *chunk, None
                except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
                    yield path, *[None] * 8, f"{type(error).__name__}: {error}"

    archives = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.{warc,warc.gz}"
    )
    return map_rows(
        archives.select("_metadata.file_path"), read_partition, _READ_SCHEMA
    )


def header_field(name: str) -> Column:
    """Extract the first value of a field from a chunk's ``header``, or null if missing or empty."""
    return F.nullif(F.regexp_extract("header", _field_pattern(name), 1), F.lit(""))


def describe_records(chunks: DataFrame) -> DataFrame:
    """Summarize ``read_chunks`` output as one row per record, plus one ``error`` row per corrupt file.

    Payload size and digest are computed from the bytes read. A revisit inherits them from the response
    that it ``refers_to``; they are null if that response is not in the archives.
    """
    summaries = chunks.filter(F.col("is_last") | F.col("error").isNotNull()).select(
        header_field("WARC-Page-ID").try_cast("long").alias("page_id"),
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        F.lit(None).cast("long").alias("refers_to"),
        header_field("WARC-Target-URI").alias("url"),
        "record_id",
        "error",
        header_field("WARC-Refers-To").alias("response_id"),
    )
    records = materialize(summaries, "records")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    inherited_cols = "payload_bytes", "payload_digest", "refers_to"
    responses = records.filter(~is_revisit)
    response_lookup = responses.select(
        "record_id", "payload_bytes", "payload_digest", "page_id"
    ).distinct()
    revisits = records.filter(is_revisit).drop(*inherited_cols)
    resolved_revisits = lookup_join(
        revisits, response_lookup.toDF("response_id", *inherited_cols), ["response_id"]
    )
    return responses.unionByName(resolved_revisits).drop("response_id")


def _field_pattern(name: str) -> str:
    return rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"


def _iter_chunks(stream: io.BufferedIOBase, chunk_bytes: int) -> Iterator[tuple]:
    patterns = [
        re.compile(_field_pattern(name))
        for name in ("WARC-Record-ID", "Content-Type", "Content-Length")
    ]
    while header := _read_head(stream, _MAX_HEADER_BYTES).decode(errors="replace"):
        if header.isspace():
            continue
        record_id, content_type, length = (
            match and match[1] for match in (p.search(header) for p in patterns)
        )
        if not header.startswith("WARC/") or not (length or "").strip().isdigit():
            raise ValueError(f"no WARC header: {header[:40]!r}")
        is_http = (content_type or "").lower().startswith("application/http")
        http_head = (
            _read_head(stream, min(int(length), _MAX_HEADER_BYTES)) if is_http else b""
        )
        payload_size = int(length) - len(http_head)
        n_read = 0
        digest = hashlib.sha256()
        for chunk_no in count():
            data = stream.read(read_size := min(chunk_bytes, payload_size - n_read))
            if len(data) < read_size:
                raise EOFError(f"{record_id} is cut off")
            n_read += len(data)
            digest.update(data)
            yield record_id, chunk_no, n_read == payload_size, header, http_head, data, n_read, digest.hexdigest()
            if n_read == payload_size:
                break


def _read_head(stream: io.BufferedIOBase, max_bytes: int) -> bytes:
    """Read header lines up to and including the first blank line, or at most ``max_bytes`` bytes."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)
