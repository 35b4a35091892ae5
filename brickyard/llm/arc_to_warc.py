"""Converts legacy ARC archives to WARC and reads WARC archives.

An ARC file opens with a version block that names the fields of its record
headers: five in version 1, ten in version 2. Each record is one header line,
as many bytes as its last field says, and a line break. From these the
converter makes WARC records with the same URL, address and content, a date in
WARC's format, an id derived from the record itself, and SHA-1 digests. Of
records with equal payloads the one with the largest key stays a response; the
others become revisits that refer to it and hold HTTP headers only.

The key is a number in the HTTP header ``X-Record-Key``, which a crawler may add.
Records without one have a null key and rank below all others, the latest first.
Archives are written with Spark's text writer, a record per row. A task holds one
archive as it is stored, usually compressed, and unpacks and passes on its records
a few megabytes at a time.

Defined cases: an empty payload is a payload like others; payloads need not be
valid text; records with equal keys, dates, URLs and payloads are all responses; a
record that is no HTTP response is all payload and becomes a resource; a folder
with only a version block gives no records. A header with other fields than
its version block names, or a length beyond the file's end, is an error.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_HEADER = b"x-record-key"
ARC_FIELDS = {1: "URL IP-address Archive-date Content-type Archive-length",
              2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename "
                 "Archive-length"}
RECORD_END = "\r\n\r\n"
# ``tie`` orders records without a key.
RECORDS = pa.schema([("key", pa.int64()), ("tie", pa.string()), ("url", pa.string()), ("address", pa.string()), ("date", pa.string()),
                     ("media_type", pa.string()), ("record_id", pa.string()), ("digest", pa.string()),
                     ("head", pa.binary()), ("payload", pa.binary())])
ARCHIVED = pa.schema([("key", pa.int64()), ("record_id", pa.string()), ("record_type", pa.string()),
                      ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
HTTP = "application/http; msgtype=response"
STEP_BYTES = 4 << 20


def opened(raw: bytes) -> io.BufferedIOBase:
    """An archive as a stream, unpacked while it is read."""
    packed = io.BytesIO(raw)
    return io.BufferedReader(gzip.GzipFile(fileobj=packed)) if raw[:2] == b"\x1f\x8b" else packed


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def http_parts(content: bytes) -> tuple[bytes | None, dict[bytes, bytes], bytes]:
    """Head without its empty line, its fields by lower-case name, and the payload; without a head all is payload."""
    if not content.startswith(b"HTTP/"):
        return None, {}, content
    head, _, payload = content.partition(b"\r\n\r\n")
    fields = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return head, {name.strip().lower(): value.strip() for name, _, value in fields}, payload


def record_key(http: dict[bytes, bytes]) -> int | None:
    return int(http[KEY_HEADER]) if KEY_HEADER in http else None


def read_arc(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields by name and content of each record after the version block."""
    at, names = 0, ARC_FIELDS[1].split()
    while header := archive.readline():
        # A URL may hold spaces; the fields after it may not.
        values = header.rstrip(b"\n").decode("utf-8", "surrogateescape").rsplit(" ", len(names) - 1)
        if len(values) != len(names):
            raise ValueError(f"the header at byte {at} has {len(values)} fields instead of {len(names)}")
        length = int(values[-1])
        content = archive.read(length)
        if len(content) < length:
            raise ValueError(f"the record at byte {at} is cut short")
        if at == 0:
            version, fields = content.decode().split("\n")[:2]
            names = fields.split()
            if fields != ARC_FIELDS.get(int(version.split()[0])):
                raise ValueError("the version block names fields that its version doesn't have")
        else:
            yield dict(zip(names, values)), content
        at += len(header) + length + len(archive.read(1))


def read_warc(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields by name and block of each record."""
    while first := archive.readline():
        if not first.startswith(b"WARC/"):
            raise ValueError("a record doesn't begin where the last one ends")
        fields = {}
        while line := archive.readline().strip():
            name, _, value = line.decode("utf-8", "surrogateescape").partition(":")
            fields[name] = value.strip()
        block = archive.read(int(fields["Content-Length"]))
        yield fields, block
        archive.read(len(RECORD_END))


def files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder).select("content")


def in_steps(rows: Iterable[tuple[int, tuple]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows with their sizes as batches of a few megabytes."""
    held, size = [], 0
    for own, row in rows:
        held.append(row)
        size += own
        if size >= STEP_BYTES or len(held) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "bigint", pa.string(): "string", pa.binary(): "binary"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)


def arc_records(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each record of the ARC files in ``folder``; ``head`` is null for records that are no HTTP responses."""
    def rows(raw: bytes) -> Iterator[tuple[int, tuple]]:
        for fields, content in read_arc(opened(raw)):
            head, http, payload = http_parts(content)
            digest, date, key = sha1(payload), fields["Archive-date"], record_key(http)
            name = f"{fields['URL']} {date} {'' if key is None else key} {digest}"
            yield len(content), (
                key, f"{date} {fields['URL']}" if key is None else "", fields["URL"], fields["IP-address"],
                f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z", fields["Content-type"],
                f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>", digest, head, payload)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for raw in batch.column(0):
                yield from in_steps(rows(raw.as_py()), RECORDS)

    return files(spark, folder).mapInArrow(parse, _ddl(RECORDS))


def convert(spark: SparkSession, arc_folder: str, warc_folder: str) -> None:
    """Writes the records of all ARC files in one folder to WARC files in another."""
    records = arc_records(spark, arc_folder)
    http = F.col("head").isNotNull()
    # Nulls are smallest, so a record with a key outranks one without.
    latest = records.where(http).groupBy("digest").agg(F.max(F.struct("key", "tie", "record_id")).alias("latest"))
    revisit = F.coalesce(http & (F.struct("key", "tie") < F.struct("latest.key", "latest.tie")), F.lit(False))
    block = F.when(http, F.concat(F.col("head"), F.lit(b"\r\n\r\n"), F.when(revisit, F.lit(b"")).otherwise(
        F.col("payload")))).otherwise(F.col("payload"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.0"), field("WARC-Type", F.when(revisit, "revisit").when(http, "response")
                                                .otherwise("resource")),
        field("WARC-Record-ID", F.col("record_id")), field("WARC-Target-URI", F.col("url")),
        field("WARC-Date", F.col("date")), field("WARC-IP-Address", F.col("address")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, field("WARC-Refers-To", F.col("latest.record_id"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        field("Content-Type", F.when(http, HTTP).otherwise(F.col("media_type"))),
        field("Content-Length", F.octet_length("block").cast("string")))
    (records.join(latest, "digest", "left").withColumn("block", block)
     .select(F.concat(head.cast("binary"), F.lit(b"\r\n\r\n"), F.col("block")).cast("string").alias("value"))
     .write.mode("overwrite").option("lineSep", RECORD_END).option("compression", "gzip").text(warc_folder))


def warc_records(spark: SparkSession, folder: str) -> DataFrame:
    """Key, id, type, reference, payload's digest and size of each record of the WARC files in ``folder``.

    A revisit has no payload of its own, so its size is null.
    """
    def rows(raw: bytes) -> Iterator[tuple[int, tuple]]:
        for fields, block in read_warc(opened(raw)):
            kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
            _, http, payload = ("", {}, block) if kind == "resource" else http_parts(block)
            if kind != "revisit" and sha1(payload) != digest:
                raise ValueError(f"{fields['WARC-Record-ID']} has another payload than its digest says")
            yield 100, (record_key(http), fields["WARC-Record-ID"], kind, fields.get("WARC-Refers-To"),
                        None if kind == "revisit" else len(payload), digest)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for raw in batch.column(0):
                yield from in_steps(rows(raw.as_py()), ARCHIVED)

    return files(spark, folder).mapInArrow(parse, _ddl(ARCHIVED))


def references(records: DataFrame) -> DataFrame:
    """``records`` with ``refers_to`` as the other record's key instead of its id, and its payload's size for revisits."""
    target = records.where("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to")).agg(
        F.max("key").alias("target"), F.max("payload_bytes").alias("target_bytes"))
    return records.join(target, "refers_to", "left").select(
        "key", F.coalesce("payload_bytes", "target_bytes").alias("payload_bytes"), "payload_digest", "record_type",
        F.col("target").alias("refers_to"))
