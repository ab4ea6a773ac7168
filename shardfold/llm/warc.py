"""Convert legacy ARC archives to WARC, and read WARC archives.

Archives are read and written as gzip text with a record separator, so any store Spark reaches will do,
and a task holds a batch of lines and one record at a time. Records are cut by their declared
lengths, never by what their content looks like. A gzip file is one task's work; give
uncompressed archives as gzip files, as they would be split inside records.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
#: Fields after the URL of a record's header line, by version of the archive.
ARC_FIELDS = {
    "1": ("ip", "date", "content_type", "length"),
    "2": ("ip", "date", "content_type", "result", "checksum", "location", "offset", "filename", "length"),
}
_ARC = "url string, ip string, date string, http string, payload binary, payload_digest string, payload_bytes bigint"
_WARC = (
    "record_id string, record_type string, target string, date string, refers_to string, "
    "payload_digest string, payload_bytes bigint, http string, payload binary"
)
_LENGTH = re.compile(rb"(?im)^Content-Length:\s*(\d+)")


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _http(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP message's head and payload; other blocks are all payload."""
    head, gap, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    return (head, payload) if gap or not head else (block, b"")


def _records(df: DataFrame, separator: str, cut: Callable, schema: str) -> DataFrame:
    """Rows of the records that ``cut(bytes, position)`` finds: (row or None, next position), None if more is needed."""
    gap = separator.encode()

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, state = b"", {}
        for batch in batches:
            data = rest + gap.join([*batch.column(0).to_pylist(), b""])
            rows, at = [], 0
            while (found := cut(data, at, state)) is not None:
                row, at = found
                if row:
                    rows.append(row)
            rest = data[at:]
            names = [field.split()[0] for field in schema.split(", ")]
            kinds = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64()}
            types = [kinds[field.split()[1]] for field in schema.split(", ")]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names)
        if rest.strip():
            raise ValueError(f"archive ends inside a record: {rest[:100]!r}")

    return df.select(F.col("value").cast("binary")).mapInArrow(parsed, schema)


def _cut_arc(data: bytes, at: int, state: dict):
    while data[at : at + 1] == b"\n":
        at += 1
    end = data.find(b"\n", at)
    if end < 0:
        return None
    line = data[at:end].decode("utf-8", "replace")
    opening = line.startswith("filedesc://")
    fields = ARC_FIELDS["1" if opening and line.count(" ") < 9 else state.get("version", "1")]
    url, *values = line.rsplit(" ", len(fields))
    head = dict(zip(fields, values))
    if len(values) != len(fields) or not head["length"].isdigit():
        raise ValueError(f"not an ARC header: {line[:200]!r}")
    start, stop = end + 1, end + 1 + int(head["length"])
    if stop > len(data):
        return None
    if opening:  # its first line begins with the version of the records that follow
        state["version"] = data[start:stop].split(b" ", 1)[0].decode()
        return None if state["version"] not in ARC_FIELDS else (None, stop)
    http, payload = _http(data[start:stop])
    text = http.decode("utf-8", "replace") if http else None
    return (url, head["ip"], head["date"], text, payload, digest(payload), len(payload)), stop


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the ARC archives (gzip, version 1 or 2) at ``path``, with the HTTP head apart from the payload."""
    return _records(spark.read.text(path, lineSep="\n"), "\n", _cut_arc, _ARC)


def _cut_warc(data: bytes, at: int, state: dict):
    while data[at : at + 1] in (b"\r", b"\n"):
        at += 1
    end = data.find(b"\r\n\r\n", at)
    if end < 0:
        return None
    lines = data[at:end].decode("utf-8", "replace").split(CRLF)
    if not lines[0].startswith("WARC/"):
        raise ValueError(f"not a WARC header: {lines[0][:200]!r}")
    head = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
    start, stop = end + 4, end + 4 + int(head["content-length"])
    if stop + 4 > len(data):
        return None
    http, payload = _http(data[start:stop])
    stored, size = head.get("warc-payload-digest", "").removeprefix("sha1:"), len(payload)
    if head["warc-type"] == "revisit":
        found = _LENGTH.search(http)
        size, payload = int(found[1]) if found else None, None
    elif digest(payload) != stored:
        raise ValueError(f"payload of {head['warc-record-id']} does not match its digest")
    text = http.decode("utf-8", "replace") if http else None
    row = (head["warc-record-id"], head["warc-type"], head.get("warc-target-uri"), head.get("warc-date"))
    return (*row, head.get("warc-refers-to"), stored, size, text, payload), stop


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC archives (gzip) at ``path``; a payload that does not match its digest is an error.

    Revisits have no payload of their own; ``payload_bytes`` is the length their HTTP head gives.
    """
    return _records(spark.read.text(path, lineSep=CRLF * 2), CRLF * 2, _cut_warc, _WARC)


def _line(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit(""))


def write_warc(records: DataFrame, path: str) -> None:
    """Write ``records`` of :func:`read_arc`, with a number ``key`` each, as WARC archives to the new folder ``path``.

    Of records with equal payloads the one with the smallest key is kept whole; the others become
    revisits that refer to it. An HTTP head without the payload's length gets it. Records that are
    not HTTP messages become resources.
    """
    same = records.groupBy("payload_digest").agg(F.min("key").alias("first"), F.count("key").alias("copies")).where("copies > 1")
    later = records.select("key", "payload_digest").join(same, "payload_digest").where("key > first")
    later = later.select("key", "first").distinct()
    name = lambda key: F.concat(F.lit("<urn:arc-record:"), key.cast("string"), F.lit(">"))
    revisit = F.col("first").isNotNull()
    time = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    length = F.concat(F.lit(f"{CRLF}Content-Length: "), F.col("payload_bytes").cast("string"))
    http = F.when(F.col("http").rlike(r"(?im)^Content-Length:\s*\d"), F.col("http")).otherwise(F.concat("http", length))
    head = F.coalesce(F.concat(http, F.lit(CRLF * 2)), F.lit("")).cast("binary")
    block = F.when(revisit, head).otherwise(F.concat(head, F.col("payload")))
    kind = F.when(revisit, "revisit").when(F.col("http").isNull(), "resource").otherwise("response")
    fields = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _line("WARC-Type", kind),
        _line("WARC-Record-ID", name(F.col("key"))),
        _line("WARC-Date", time),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-IP-Address", F.col("ip")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        _line("WARC-Refers-To", name(F.col("first"))),
        _line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _line("Content-Type", F.when(F.col("http").isNotNull(), "application/http;msgtype=response")),
        _line("Content-Length", F.length("block").cast("string")),
        F.lit(CRLF),
    ).cast("binary")
    whole = records.join(later, "key", "left").withColumn("block", block).select(F.concat(fields, "block").cast("string"))
    whole.write.option("lineSep", CRLF * 2).option("compression", "gzip").text(path)


def convert(spark: SparkSession, arc_path: str, warc_path: str, key: Column) -> DataFrame:
    """Convert the ARC archives at ``arc_path``, write them to the new folder ``warc_path`` and read them back.

    ``key`` gives each record's number from the columns of :func:`read_arc`; the result has it as ``key``,
    and as ``refers_to`` that of the record a revisit refers to.
    """
    write_warc(read_arc(spark, arc_path).withColumn("key", key), warc_path)
    number = lambda name: F.regexp_extract(name, r"^<urn:arc-record:(-?\d+)>$", 1).cast("bigint")
    return read_warc(spark, warc_path).withColumn("key", number("record_id")).withColumn("refers_to", number("refers_to"))
