"""Write web pages as WARC archives and read archives back safely.

Equal payloads are stored once: later captures become revisit records that
refer to the first.  A reader can't trust the text "WARC/1.1" to begin a
record, since payloads may contain it.  So every occurrence is a candidate
with a successor, the place where its record would end.  Pointer jumping from
the start of the archive keeps only the candidates that this chain reaches.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 100
#: Archives are closed beyond this size, so that a task can hold one.
ARCHIVE_BYTES = 1 << 25
_MAGIC = b"WARC/1.1\r\n"
_END = b"\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None) -> bytes:
    """One capture without the blank lines that end it; `first` is the page whose payload it repeats."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    name = "none" if page_id is None else page_id
    fields = [
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Target-URI: {re.sub('[\x00-\x20]', '', url or f'urn:page:{name}')}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if first is not None:
        fields += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {_PROFILE}"]
    return _MAGIC + "\r\n".join(fields).encode("utf-8", "replace") + _END + block


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record for each row of `pages` (page_id, url, html) to gzipped WARC files in `folder`.

    A null html counts as empty.  Of pages with equal payloads of at least 100
    bytes, that with the least page_id is the response and the others revisit
    it.  Spark's writer commits the files, so tasks can fail and run again.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    repeated = (
        pages.where(F.octet_length("html") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "first")
    )
    captures = pages.join(repeated, "digest", "left").withColumn(
        "first", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    )

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for batch in batches:
            columns = [batch.column(name) for name in ("page_id", "url", "html", "digest", "first")]
            for row in zip(*columns, strict=True):
                page_id, url, html, digest, first = (value.as_py() for value in row)
                records.append(_record(page_id, url, html.encode("utf-8", "surrogatepass"), digest, first))
                size += len(records[-1])
                if size >= archive_bytes:
                    # The writer ends the file, and with it the last record.
                    yield pa.RecordBatch.from_pydict({"archive": [_END.join(records)]})
                    records, size = [], 0
        if records:
            yield pa.RecordBatch.from_pydict({"archive": [_END.join(records)]})

    (
        captures.select("page_id", "url", "html", "digest", "first")
        .mapInArrow(archives, "archive binary")
        .select(F.col("archive").cast("string"))
        .write.option("maxRecordsPerFile", 1)
        .option("lineSep", _END.decode())
        .option("compression", "gzip")
        .text(folder)
    )


def reachable_records(archive: bytes) -> Iterator[tuple[dict[bytes, bytes], bytes]]:
    """Header fields and block of each true record, in order.

    Raises ValueError if the chain of records doesn't end where the archive does.
    """
    begins = [match.start() for match in re.finditer(re.escape(_MAGIC), archive)]
    places = {begin: number for number, begin in enumerate(begins)}
    end = len(begins)
    following, heads = np.full(end + 2, end + 1), []  # `end` is the end of the archive, `end + 1` nowhere
    following[end] = end
    for number, begin in enumerate(begins):
        stop = archive.find(_END, begin)
        length = re.search(rb"\r\nContent-Length: (\d+)(?=\r\n)", archive[begin : stop + 2]) if stop >= 0 else None
        heads.append((stop + 4, int(length[1]) if length else 0))
        after = sum(heads[-1]) + 4
        if length and archive[after - 4 : after] == _END:
            following[number] = end if after == len(archive) else places.get(after, end + 1)
    reached = np.zeros(end + 2, bool)
    reached[places.get(0, end if not archive else end + 1)] = True
    jump = following
    for _ in range(end.bit_length() + 1):
        reached[jump[reached]] = True
        jump = jump[jump]
    if reached[end + 1] or not reached[end]:
        raise ValueError("the archive is damaged: its records don't form a chain from start to end")
    for number in np.flatnonzero(reached[:end]).tolist():
        body, length = heads[number]
        lines = archive[begins[number] + len(_MAGIC) : body - 4].split(b"\r\n")
        yield dict(line.split(b": ", 1) for line in lines if b": " in line), archive[body : body + length]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Captures of all archives in `folder`, gzipped or plain.

    Returns page_id, payload_bytes and payload_digest (of the full payload),
    record_type (response or revisit) and refers_to (the page that a revisit
    repeats).  A response whose payload doesn't match its digest raises
    ValueError.
    """

    def page(field: bytes | None) -> int | None:
        number = re.fullmatch(rb"<urn:page:(-?\d+)>", field or b"")
        return int(number[1]) if number else None

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                archive = content.as_py()
                archive = gzip.decompress(archive) if archive.startswith(b"\x1f\x8b") else archive
                for fields, block in reachable_records(archive):
                    http, _, payload = block.partition(_END)
                    digest = fields[b"WARC-Payload-Digest"].removeprefix(b"sha256:").decode()
                    kind = fields[b"WARC-Type"].decode()
                    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"the payload of {fields[b'WARC-Record-ID'].decode()} doesn't match its digest")
                    size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
                    rows.append((page(fields[b"WARC-Record-ID"]), size, digest, kind, page(fields.get(b"WARC-Refers-To"))))
                kinds = pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()
                columns = list(zip(*rows, strict=True)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
                    names=[field.split()[0] for field in _FIELDS.split(", ")],
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(captures, _FIELDS)
