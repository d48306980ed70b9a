"""Read, write and parse WARC records (ISO 28500), including HTTP header parsing and URL canonicalisation."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.arrays import SLICE_BYTES
from lendlens.llm.columns import let

HEADER_TERMINATOR = "\r\n\r\n"
MAX_RECORD_BYTES = 2**30
SPLIT_SCHEMA = pa.schema({"record": pa.binary(), "torn_file": pa.string()})
# Click-tracking query parameters, which do not identify the page.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[^=]*|gclid|fbclid|msclkid)(=|$)"
# Captures the scheme, host, port, path and query of an absolute URL.
URL_PATTERN = r"(?s)^<?([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:>]+)(?::(\d*))?([^?#>]*)(?:\?([^#>]*))?"
DEFAULT_PORTS = ("http:80", "https:443")


class _TolerantGzipReader(io.RawIOBase):
    """Gzip reader that treats corrupt or truncated data as EOF and sets ``damaged`` instead of raising."""

    def __init__(self, content: bytes):
        self._members = gzip.GzipFile(fileobj=io.BytesIO(content))
        self.damaged = False

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        try:
            return 0 if self.damaged else self._members.readinto1(buffer)
        except (EOFError, gzip.BadGzipFile, zlib.error):
            self.damaged = True
            return 0


def _iter_records(content: bytes) -> Iterator[tuple[bytes, bool]]:
    """Yield ``(record, is_truncated)`` for each record in a file. Corruption between records yields an empty one."""
    gzip_reader = (
        _TolerantGzipReader(content) if content.startswith(b"\x1f\x8b") else None
    )
    stream = io.BufferedReader(gzip_reader) if gzip_reader else io.BytesIO(content)
    header_bytes = b""
    for line in stream:
        if header_bytes or line.startswith(b"WARC/"):
            header_bytes += line
        if header_bytes and not line.strip():
            length_match = re.search(rb"(?im)^content-length:[ \t]*(\d+)", header_bytes)
            content_length = int(length_match[1]) if length_match else 0
            block = stream.read(min(content_length, MAX_RECORD_BYTES))
            yield header_bytes + block, len(block) < content_length
            if len(block) < min(content_length, MAX_RECORD_BYTES):
                return
            header_bytes = b""
    if header_bytes or (gzip_reader and gzip_reader.damaged):
        yield header_bytes, True


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, content in (
        file_row
        for batch in batches
        for file_row in zip(batch["path"], batch["content"])
    ):
        for record, is_truncated in _iter_records(content.as_py()):
            rows.append(
                {"record": record, "torn_file": path.as_py() if is_truncated else None}
            )
            buffered_bytes += len(record)
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, SPLIT_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, SPLIT_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse plain or gzipped WARC files. Each file is read by a single task and is limited to 2 GB.

    A truncated or corrupt file yields all records before the failure, then one row flagged ``truncated`` with the
    file path in ``torn_file``. Blocks over 1 GB are truncated and flagged the same way. Empty files yield no rows.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    records = parse_records(
        files.mapInArrow(_split_files, "record binary, torn_file string"),
        carry=["torn_file"],
    )
    return records.withColumn(
        "truncated", F.col("truncated") | F.isnotnull("torn_file")
    )


def write_warc(raw_df: DataFrame, path: str, record_col: str = "record") -> None:
    """Write complete binary records as gzipped files in a new directory, skipping nulls."""
    # The text sink writes bytes unchanged, and its line separator supplies the record terminator.
    content = F.col(record_col).cast("binary")
    has_terminator = F.endswith(content, F.lit(HEADER_TERMINATOR.encode())).cast("int")
    stripped = F.substr(
        content,
        F.lit(1),
        F.octet_length(content) - has_terminator * len(HEADER_TERMINATOR),
    ).cast("string")
    raw_df.where(content.isNotNull()).select(stripped).write.text(
        path, compression="gzip", lineSep=HEADER_TERMINATOR
    )


def parse_header_fields(header_text: Column) -> Column:
    """Parse headers after the start line into ``(name, value)`` structs, lowercasing names and unfolding lines."""

    def parse_field(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.substr(line, F.instr(line, ":") + 1)
        return F.struct(
            F.lower(F.trim(name)).alias("name"),
            F.btrim(value, F.lit(" \t")).alias("value"),
        )

    lines = F.split(F.regexp_replace(header_text, r"\r\n[ \t]+", " "), "\r\n")
    return F.transform(
        F.filter(lines, lambda line, index: (index > 0) & line.contains(":")),
        parse_field,
    )


def header(fields: Column, name: str) -> Column:
    """Return the value of the first header field matching the lowercase ``name``, or null if absent."""
    return F.get(F.filter(fields, lambda field: field["name"] == name), 0)["value"]


def _split_header(message: Column) -> Column:
    """Split a binary message at the first blank line into ``head`` (text) and ``rest`` (bytes)."""

    def split_at(position: Column) -> Column:
        header_text = F.make_valid_utf8(
            F.substr(message, F.lit(1), position - 1).cast("string")
        )
        return F.struct(
            header_text.alias("head"),
            F.substr(message, position + len(HEADER_TERMINATOR)).alias("rest"),
        )

    # The string is only searched and measured bytewise, so binary bodies are safe.
    return let(
        F.octet_length(F.substring_index(message.cast("string"), HEADER_TERMINATOR, 1))
        + 1,
        split_at,
    )


def parse_records(
    raw_df: DataFrame, record_col: str = "record", carry: Sequence[str] = ()
) -> DataFrame:
    """Parse a binary column containing one WARC record per row.

    Returns ``record_id``, ``warc_type``, ``target_uri``, ``warc_date``, ``profile``, ``payload_digest`` and
    ``truncated``, plus ``status``, ``headers`` and ``payload`` from the embedded HTTP response. Records shorter
    than their Content-Length are flagged as truncated. Missing or malformed fields are null. Every input row
    produces one output row, including null, empty and duplicate records, and empty input returns no rows.
    Columns listed in ``carry`` are passed through.
    """
    parts = raw_df.select(
        *carry, F.inline(F.array(_split_header(F.col(record_col).cast("binary"))))
    )
    parts = parts.select(
        *carry, parse_header_fields(F.col("head")).alias("warc"), "rest"
    )

    def get_warc_header(name: str) -> Column:
        return header(F.col("warc"), name)

    content_length = F.coalesce(
        get_warc_header("content-length").try_cast("int"), F.octet_length("rest")
    )
    http = _split_header(F.substr("rest", F.lit(1), content_length))
    is_incomplete = (F.octet_length("rest") < content_length).alias("cut_short")
    parts = parts.select(*carry, "warc", is_incomplete, F.inline(F.array(http)))
    return parts.select(
        get_warc_header("warc-record-id").alias("record_id"),
        F.lower(get_warc_header("warc-type")).alias("warc_type"),
        get_warc_header("warc-target-uri").alias("target_uri"),
        get_warc_header("warc-date").try_cast("timestamp").alias("warc_date"),
        get_warc_header("warc-profile").alias("profile"),
        get_warc_header("warc-payload-digest").alias("payload_digest"),
        (get_warc_header("warc-truncated").isNotNull() | F.col("cut_short")).alias(
            "truncated"
        ),
        F.regexp_extract("head", r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        parse_header_fields(F.col("head")).alias("headers"),
        F.col("rest").alias("payload"),
        *carry,
    )


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes (RFC 3986, 6.2.2)."""

    def normalize_escape(part: Column) -> Column:
        hex_code = F.substr(part, F.lit(2), F.lit(2))
        rest = F.substr(part, F.lit(4))
        character = F.char(F.conv(hex_code, 16, 10).cast("int"))
        escape = F.when(character.rlike("[A-Za-z0-9._~-]"), character).otherwise(
            F.concat(F.lit("%"), F.upper(hex_code))
        )
        return F.when(part.rlike("^%[0-9A-Fa-f]{2}"), F.concat(escape, rest)).otherwise(
            part
        )

    return F.array_join(F.transform(F.split(text, "(?=%)"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(
        F.substr(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), F.lit(2)), "/"
    )
    return F.concat(
        F.lit("/"),
        F.array_join(
            F.aggregate(segments, F.array().cast("array<string>"), resolve_segment), "/"
        ),
    )


def canonical_url(url: Column) -> Column:
    """Return the canonical form of an absolute URL, or null for any other input.

    Lowercases the scheme and host, and normalises percent-encoding and dot segments. Removes user info, default
    ports, fragments and tracking parameters, and sorts the remaining query parameters. The scheme, ``www.``, path
    case and trailing slash are preserved because they can change the server's response.
    """
    scheme, host, port, path, query = (
        F.regexp_extract(F.trim(url), URL_PATTERN, group) for group in range(1, 6)
    )
    scheme = F.lower(scheme)
    host = F.lower(F.regexp_replace(host, r"\.$", ""))
    non_default_port = F.when(
        (port != "") & ~F.concat_ws(":", scheme, port).isin(*DEFAULT_PORTS), port
    )
    parameters = F.filter(
        F.split(_normalize_percent_encoding(query), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    origin = F.concat(scheme, F.lit("://"), F.concat_ws(":", host, non_default_port))
    path = _remove_dot_segments(_normalize_percent_encoding(path))
    normalized_url = F.concat(
        origin, path, F.lit("?"), F.array_join(F.sort_array(parameters), "&")
    )
    return F.when(host != "", F.regexp_replace(normalized_url, r"^([^?]*)\?$", "$1"))
