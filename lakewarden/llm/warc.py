"""Write crawled pages as dictionary-compressed WARC archives and read them back.

Every task writes one archive.  It trains a Zstandard dictionary on the first
records it holds, puts the dictionary into a leading skippable frame, and
compresses each record as a frame of its own, so that any record can be read
alone and small pages still compress well.

A payload that occurs more than once is stored once, in the record with the
largest page id; the others become ``revisit`` records that refer to it and
keep the length and digest of the full payload in their headers.

Archives are opened through ``pyarrow.fs``, so the folder may be a shared mount
or an object store.  A task writes under a name of its own and renames the file
when it is complete; a repeated task replaces its archive as a whole.

Defined results: NULL html is an empty payload; NULL urls and ids are left out
of the headers; line breaks in a url are percent-encoded; an empty table gives
no records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Magic number of the skippable frame that holds the dictionary of a ``.warc.zst`` file.
DICTIONARY_FRAME = 0x184D2A5D
RECORD_ID = "urn:page:"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)


def _warc_record(page_id, url, payload: bytes, sha1: str, refers_to, date: str) -> bytes:
    """One WARC 1.1 record; a revisit keeps the HTTP headers and drops the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="".join(map(chr, range(33, 127)))))
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <{RECORD_ID}{refers_to}>")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _train(samples: list[bytes], size: int) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from ``samples``; None when they are too few or too alike to train on."""
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    dictionary_bytes: int = 65_536,
    sample_bytes: int = 4_000_000,
    level: int = 3,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) under ``folder``; returns archive and records per task.

    Of equal payloads of at least ``min_revisit_bytes`` bytes only one is stored.
    ``sample_bytes`` bounds the records each task trains its dictionary on.
    The result is lazy: archives exist once it has been stored or counted.
    """
    rows = pages.select(
        "page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    ).withColumn("sha1", F.sha1("payload"))
    repeated = (
        rows.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("sha1").agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("sha1", "first_id")
    )
    rows = rows.join(repeated, "sha1", "left").select(
        "page_id", "url", "payload", "sha1",
        F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")).alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name = f"{path}/pages-{TaskContext.get().partitionId():06d}.warc.zst"
        draft = f"{path}/.{uuid.uuid4().hex}"
        records = (
            _warc_record(*row, date)
            for batch in batches
            for row in zip(*(batch.column(i).to_pylist() for i in range(5)))
        )
        held, size, n = [], 0, 0
        for record in records:
            held.append(record)
            size += len(record)
            if size >= sample_bytes:
                break
        if not held:
            return
        with store.open_output_stream(draft, compression=None) as out:
            trained = _train(held, dictionary_bytes)
            if trained:
                data = trained.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
            packer = zstandard.ZstdCompressor(level=level, dict_data=trained)
            for part in (held, records):
                for record in part:
                    out.write(packer.compress(record))
                    n += 1
        store.move(draft, name)
        yield pa.RecordBatch.from_pydict({"archive": [name.rsplit("/", 1)[1]], "records": pa.array([n], pa.int64())})

    return rows.mapInArrow(write, "archive string, records long")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive opened for reading."""
    head = stream.read(8)
    trained = None
    if len(head) == 8 and struct.unpack("<I", head[:4])[0] == DICTIONARY_FRAME:
        trained = zstandard.ZstdCompressionDict(stream.read(struct.unpack("<I", head[4:])[0]))
    else:
        stream.seek(0)
    text = zstandard.ZstdDecompressor(dict_data=trained).stream_reader(stream, read_across_frames=True)
    held = b""
    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            more = text.read(1 << 20)
            if not more:
                return
            held += more
        headers = dict(line.split(": ", 1) for line in held[:end].decode().split("\r\n")[1:])
        stop = end + 4 + int(headers["Content-Length"]) + 4
        parts, have = [held], len(held)
        while have < stop:
            parts.append(text.read(max(1 << 20, stop - have)))
            if not parts[-1]:
                raise EOFError("the archive ends inside a record")
            have += len(parts[-1])
        held = b"".join(parts)
        yield headers, held[end + 4 : stop - 4]
        held = held[stop:]


def _page_number(uri: str | None) -> int | None:
    number = (uri or "").removeprefix(f"<{RECORD_ID}").rstrip(">")
    return int(number) if number else None


def read_archives(spark: SparkSession, archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of ``archives`` (column archive, names in ``folder``), each archive read by one task.

    The payload's length and digest are measured on stored payloads and taken from
    the headers of revisits.  ``payloads=False`` leaves the payload column NULL.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        schema = pa.schema([
            ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
        ])
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with store.open_input_file(f"{path}/{name}") as stream:
                    for head, block in read_records(stream):
                        http, payload = block.split(b"\r\n\r\n", 1)
                        if head["WARC-Type"] == "response":
                            length, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        else:
                            length = int(http.rsplit(b"Content-Length: ", 1)[1])
                            digest, payload = head["WARC-Payload-Digest"].removeprefix("sha1:"), None
                        rows.append((
                            _page_number(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"],
                            _page_number(head.get("WARC-Refers-To")), length, digest, payload if payloads else None,
                        ))
                        size += len(block) if payloads else 200
                        if size > 16_000_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    tasks = max(1, archives.count())
    return archives.select("archive").repartition(tasks, "archive").mapInArrow(read, RECORD_SCHEMA)
