"""Web archives of individually compressed records that share a dictionary.

Pages look alike, and a record compressed on its own can't draw on the others.
Each archive therefore starts with a skippable frame that holds a Zstandard
dictionary trained on its first records; every record is a frame of its own,
so one can be read without those before it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.session import fresh_dir, stored
from storelens.sources.tables import read_table

#: Starts the skippable frame of a dictionary in archives of this kind.
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: A dictionary learns from the records in an archive's first bytes.
SAMPLE_BYTES = 2 << 20
#: A task begins another archive when one has reached this size.
ARCHIVE_BYTES = 256 << 20


def record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, date: str) -> bytes:
    """A response record, or a revisit of the page ``first_id`` if that is another."""
    revisit = first_id is not None and first_id != page_id
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    url = "".join(c for c in url or "about:blank" if c > " ")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Target-URI: {url}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http;msgtype=response"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{first_id}>"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary; empty when there is too little to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


class ArchiveWriter:
    """Writes records to ``target``; holds back the first ones until the dictionary is trained."""

    def __init__(self, target):
        self.target, self.waiting, self.held, self.pack, self.size = target, [], 0, None, 0

    def _begin(self) -> None:
        trained = _dictionary(self.waiting)
        self.size += self.target.write(struct.pack("<II", DICTIONARY_MAGIC, len(trained)) + trained)
        self.pack = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(trained) if trained else None).compress
        for r in self.waiting:
            self.size += self.target.write(self.pack(r))
        self.waiting = []

    def write(self, one: bytes) -> None:
        if self.pack:
            self.size += self.target.write(self.pack(one))
            return
        self.waiting.append(one)
        self.held += len(one)
        if self.held >= SAMPLE_BYTES:
            self._begin()

    def close(self) -> None:
        if not self.pack:
            self._begin()
        self.target.close()


def read_records(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an open archive."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive doesn't start with a dictionary")
    trained = source.read(size)
    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
    stream = io.BufferedReader(unpack.stream_reader(source, read_across_frames=True), 1 << 20)
    while stream.readline():
        head = {}
        while (line := stream.readline().decode().rstrip("\r\n")):
            name, _, value = line.partition(": ")
            head[name] = value
        yield head, stream.read(int(head["Content-Length"]))
        stream.read(4)


def write_archives(pages: DataFrame, path: str, date: str) -> DataFrame:
    """Write ``pages(page_id, url, html, ...)`` to archives below ``path`` and list them.

    Of equal payloads the smallest page_id is a response and the others
    revisit it. A null html is an empty payload. A task that runs again
    writes new files; the list names only those of the run that counted.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(path)
        files.create_dir(root, recursive=True)
        writer, name = None, ""
        for batch in batches:
            for page in batch.to_pylist():
                if writer is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    writer = ArchiveWriter(files.open_output_stream(f"{root}/{name}"))
                writer.write(record(page["page_id"], page["url"], page["payload"], page["first_id"], date))
                if writer.size >= ARCHIVE_BYTES:
                    writer.close()
                    yield pa.RecordBatch.from_pydict({"archive": [f"{path}/{name}"]})
                    writer = None
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{path}/{name}"]})

    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    first = pages.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    return stored(pages.join(first.drop("n"), "digest", "left").drop("digest").mapInArrow(write, "archive string"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the listed archives: page_id, record_type, refers_to, payload_bytes, payload_digest."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda urn: None if urn is None or urn == "<urn:page:None>" else int(urn[10:-1])
        for batch in batches:
            for name in batch["archive"].to_pylist():
                files, root = fs.FileSystem.from_uri(name)
                rows = []
                with files.open_input_stream(root) as source:
                    for head, block in read_records(source):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size, digest = int(http.rpartition(b": ")[2]), head["WARC-Payload-Digest"].removeprefix("sha1:")
                        if head["WARC-Type"] == "response":
                            if digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
                                raise ValueError(f"{head['WARC-Record-ID']} in {name} doesn't match its digest")
                        rows.append((number(head["WARC-Record-ID"]), head["WARC-Type"], number(head.get("WARC-Refers-To")),
                                     size, digest))
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"])

    spread = archives.repartition(archives.sparkSession.sparkContext.defaultParallelism * 4, "archive")
    return spread.mapInArrow(read, "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to compressed web archives and read back from them."""
    archives = write_archives(read_table(spark, root, "pages"), fresh_dir(spark, "warc"), "2024-01-01T00:00:00Z")
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
