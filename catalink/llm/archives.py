"""Web archives packaged in ZIP files: written in parallel, read back by ranges.

A package is a ZIP file with two stored (uncompressed) members: a WARC file
whose records are each compressed by themselves, and an index with one line per
record. The reader never extracts a package. It reads the end of the file, the
central directory (ZIP64 where sizes need it) and the index, and then exactly
the bytes of each record.

Records with equal payloads of ``MIN_REVISIT`` bytes or more are stored once: the
smallest key's record is the response, the others are revisits that refer to it.

Packages lie on a file system that all executors share, addressed through
``pyarrow.fs``. A task that is run again writes a new file, and only files of
tasks that succeeded are listed and read.

Results for special rows: null payloads and URLs count as empty; repeated rows
get a record each; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.llm.tables import dealt, stored
from catalink.sources.tables import new_run_dir

MIN_REVISIT = 100
PACKAGE_BYTES = 256 << 20       # of compressed records; a package ends after it
WARC, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END, _END64, _LOCATOR, _ENTRY, _LOCAL = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4"


def _open(uri: str):
    system, path = pafs.FileSystem.from_uri(uri)
    return system, path


def record(key: int, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit carries the HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{key}>",
              "WARC-Target-URI": " ".join(url.split()), "WARC-Payload-Digest": f"sha256:{digest}",
              "WARC-Date": "1970-01-01T00:00:00Z", "Content-Type": "application/http; msgtype=response",
              "Content-Length": str(len(block))}
    if refers_to is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parsed(raw: bytes) -> dict:
    """The fields of a WARC record that ``record`` wrote, and its payload (None for a revisit)."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(x.split(b": ")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length"))
    number = lambda x: int(x.strip("<>").rsplit(":", 1)[1])  # a record's key
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"), "payload_bytes": size,
            "refers_to": number(fields["WARC-Refers-To"]) if revisit else None, "payload": None if revisit else payload}


class _Package:
    """A ZIP file under construction, streamed to the shared file system."""

    def __init__(self, folder: str):
        self.uri = f"{folder}/{uuid.uuid4().hex}.zip"
        system, path = _open(self.uri)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.sink = system.open_output_stream(path)
        self.zip = zipfile.ZipFile(_Forward(self.sink), "w", zipfile.ZIP_STORED, allowZip64=True)
        self.member = self.zip.open(zipfile.ZipInfo(WARC), "w", force_zip64=True)
        self.size, self.lines = 0, []

    def add(self, key: int, raw: bytes) -> None:
        packer = zlib.compressobj(1, wbits=31)
        data = packer.compress(raw) + packer.flush()
        self.member.write(data)
        self.lines.append(json.dumps({"page_id": key, "offset": self.size, "length": len(data)}))
        self.size += len(data)

    def close(self) -> tuple[str, int]:
        self.member.close()
        self.zip.writestr(zipfile.ZipInfo(INDEX), "\n".join(self.lines))
        self.zip.close()
        self.sink.close()
        return self.uri, len(self.lines)


class _Forward:
    """A write-only file without seeking, as object stores offer it."""

    def __init__(self, sink):
        self.sink, self.at = sink, 0

    def write(self, data: bytes) -> int:
        self.sink.write(bytes(data))
        self.at += len(data)
        return len(data)

    def tell(self) -> int:
        return self.at

    def flush(self) -> None:
        pass

    def seekable(self) -> bool:
        return False


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package, done = None, []
        for batch in batches:
            for i in range(batch.num_rows):
                key, url, html, digest, refers_to = (batch.column(c)[i].as_py() for c in range(5))
                package = package or _Package(folder)
                package.add(key, record(key, url or "", html.encode(), digest, refers_to))
                if package.size >= PACKAGE_BYTES:
                    done.append(package.close())
                    package = None
        if package:
            done.append(package.close())
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done)], ["uri", "records"])
    return run


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Write every row of ``pages`` as a record below ``folder``; returns the packages: uri, records."""
    rows = pages.select(F.col(key).cast("long").alias("id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(payload).cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    # Payloads stay where they are read: only keys and digests are grouped.
    large = rows.filter(F.octet_length("html") >= MIN_REVISIT).select("id", "digest")
    firsts = large.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    revisits = large.join(firsts, "digest").filter("id > first").select("id", F.col("first").alias("refers_to")).distinct()
    return stored(rows.join(revisits, "id", "left").select("id", "url", "html", "digest", "refers_to")
                  .mapInArrow(_write(folder), "uri string, records long"), "archive-packages")


@dataclass
class Member:
    """A stored member of a package: where its bytes lie."""

    name: str
    offset: int
    size: int


def members(file, size: int) -> list[Member]:
    """The members of a ZIP file, from its central directory; ``file`` reads ranges."""
    tail_at = max(0, size - 65_557 - 20)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(_END)
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, start = struct.unpack("<HII", tail[end + 10:end + 20])
    if tail[max(0, end - 20):end][:4] == _LOCATOR and (count == 0xFFFF or 0xFFFFFFFF in (length, start)):
        at, = struct.unpack("<Q", tail[end - 12:end - 4])
        more = file.read_at(56, at)
        if more[:4] != _END64:
            raise ValueError("not a ZIP file: ZIP64 record missing")
        count, length, start = struct.unpack("<QQQ", more[32:56])
    directory, found, at = file.read_at(length, start), [], 0
    for _ in range(count):
        if directory[at:at + 4] != _ENTRY:
            raise ValueError("damaged central directory")
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, whole, n_name, n_extra, n_comment = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        local, = struct.unpack("<I", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        packed, local = _wide(extra, whole, packed, local)
        if method == 0:
            head = file.read_at(30, local)
            if head[:4] != _LOCAL:
                raise ValueError(f"damaged member {name}")
            found.append(Member(name, local + 30 + sum(struct.unpack("<HH", head[26:30])), packed))
        at += 46 + n_name + n_extra + n_comment
    return found


def _wide(extra: bytes, whole: int, packed: int, local: int) -> tuple[int, int]:
    """Size and place of a member, from its ZIP64 field where the short ones are full."""
    at = 0
    while at + 4 <= len(extra):
        kind, n = struct.unpack("<HH", extra[at:at + 4])
        if kind == 1:
            values = iter(struct.unpack(f"<{n // 8}Q", extra[at + 4:at + 4 + n // 8 * 8]))
            _ = next(values) if whole == 0xFFFFFFFF else whole
            packed = next(values) if packed == 0xFFFFFFFF else packed
            local = next(values) if local == 0xFFFFFFFF else local
        at += 4 + n
    return packed, local


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri in batch.column("uri").to_pylist():
            system, path = _open(uri)
            with system.open_input_file(path) as file:
                found = {m.name: m for m in members(file, file.size())}
                data, index = found[WARC], found[INDEX]
                lines, rows = file.read_at(index.size, index.offset).splitlines(), []
                for i, line in enumerate(lines):
                    place = json.loads(line)
                    row = parsed(zlib.decompress(file.read_at(place["length"], data.offset + place["offset"]), wbits=31))
                    if row["payload"] is not None and hashlib.sha256(row["payload"]).hexdigest() != row["payload_digest"]:
                        raise ValueError(f"damaged record {row['page_id']} in {uri}")
                    rows.append(row)
                    if len(rows) == 500 or i + 1 == len(lines):
                        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                        rows = []


_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()),
                     ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def read_archives(packages: DataFrame) -> DataFrame:
    """Every record of the packages in ``packages`` (uri): keys, types, digests and payloads."""
    return dealt(packages.select("uri"), "uri").mapInArrow(
        _read, "page_id long, url string, record_type string, payload_digest string, payload_bytes long, "
               "refers_to long, payload binary")


def archive_folder(spark) -> str:
    """A fresh folder for packages below the shared work folder, as a URI."""
    folder = new_run_dir(spark, "archives")
    return folder if ":" in folder.split("/")[0] else f"file://{folder}"
