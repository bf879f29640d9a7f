"""Web archives in ZIP packages: write pages as WARC records into stored members, and
read single records back by byte range through the package's own directories.

A package holds ``archive/<n>.warc.gz`` members and one ``indexes/<n>.cdx`` each. Records
are compressed one by one and members are stored as they are, so every record has a fixed
place in the file. Index entries name their record, its offset in the member and its length.

Packages of other tools are read too: one sorted index may list the records of several
members, plain or as compressed blocks that a second, short index (``.idx``) gives the places of.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import new_path
from eventlens.session import join_path

MEMBER = 4 << 20  # bytes of records gathered in one member, unless one record is larger
#: ZIP structures: signature and layout after it, all little-endian.
LOCAL, CENTRAL, END = b"PK\3\4", b"PK\1\2", b"PK\5\6"
END64, LOCATOR64 = b"PK\6\6", b"PK\6\7"
FULL16, FULL32 = 0xFFFF, 0xFFFFFFFF
PARTS = ("archive/", "indexes/")  # a package's folders of records and of their indexes


def digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base 32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(key: str | None, url: str, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record of an HTTP response. With ``refers_to`` it is a revisit: it keeps
    the HTTP headers, which state the payload's length, and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = http.encode() + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {digest(payload)}' if key is None else key)}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join(c for c in url if c >= " "),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
    }
    if key is not None:
        head["X-Page-Key"] = key
    if refers_to is not None:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 "X-Refers-To-Key": refers_to}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def headers(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name, without the first line."""
    fields = (line.partition(":") for line in lines.decode(errors="replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record. A record that holds no HTTP
    message is all payload."""
    head, _, body = record.partition(b"\r\n\r\n")
    warc = headers(head)
    body = body[:int(warc["content-length"])]
    if not warc.get("content-type", "").startswith("application/http"):
        return warc, {}, body
    http, _, payload = body.partition(b"\r\n\r\n")
    return warc, headers(http), payload


def zip_chunks(members: Iterator[tuple[str, bytes]], gap: int = 0, zip64: bool = False) -> Iterator[bytes]:
    """A ZIP package of stored members, chunk by chunk: each member, then the directory.

    ``gap`` foreign bytes may follow every chunk; offsets allow for them, and the last
    gap is declared as the package's comment. ZIP64 fields are written where a value
    needs them, or always with ``zip64``.
    """
    at, entries = 0, []
    for name, data in members:
        raw, crc, n = name.encode(), zlib.crc32(data), len(data)
        wide = zip64 or n >= FULL32
        extra = struct.pack("<HHQQ", 1, 16, n, n) if wide else b""
        size = FULL32 if wide else n
        common = struct.pack("<HHHHHIIIHH", 45 if wide else 20, 0x800, 0, 0, 0x21, crc, size, size,
                             len(raw), len(extra))
        yield (chunk := LOCAL + common + raw + extra + data)
        far = zip64 or at >= FULL32
        values = [n, n] * wide + [at] * far
        extra = struct.pack(f"<HH{len(values)}Q", 1, 8 * len(values), *values) if values else b""
        common = common[:-2] + struct.pack("<H", len(extra))
        entries.append(CENTRAL + struct.pack("<H", 45) + common + struct.pack(
            "<HHHII", 0, 0, 0, 0, FULL32 if far else at) + raw + extra)
        at += len(chunk) + gap
    central, count = b"".join(entries), len(entries)
    tail = b""
    if zip64 or at >= FULL32 or count >= FULL16:
        tail = (END64 + struct.pack("<QHHIIQQQQ", 44, 45, 45, 0, 0, count, count, len(central), at)
                + LOCATOR64 + struct.pack("<IQI", 0, at + len(central), 1))
        count, start, length = FULL16, FULL32, FULL32
    else:
        start, length = at, len(central)
    yield central + tail + END + struct.pack("<HHHHIIH", 0, 0, count, count, length, start, gap)


def directory(read: Callable[[int, int], bytes], size: int, needed: tuple[str, ...] = ("",)) -> dict[str, tuple[int, int]]:
    """Offset and length of each stored member's data, from the central directory.

    ``read(offset, length)`` gives bytes of the package; only its directories and the
    members' short local headers are read. Raises ValueError for a file without an end
    record and for compressed members, which have no byte ranges to read; those whose names
    don't begin like one of ``needed`` are left out instead.
    """
    tail_at = max(0, size - 22 - FULL16)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(END)
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20:end + 22], "little") != len(tail):
        end = tail.rfind(END, 0, end)
    if end < 0:
        raise ValueError("no ZIP end record")
    count, length, start = struct.unpack("<HII", tail[end + 10:end + 20])
    if count == FULL16 or length == FULL32 or start == FULL32:
        locator = read(tail_at + end - 20, 20)
        if locator[:4] == LOCATOR64:
            record = read(int.from_bytes(locator[8:16], "little"), 56)
            count, length, start = struct.unpack("<QQQ", record[32:56])
    central, at, found = read(start, length), 0, {}
    for _ in range(count):
        method, = struct.unpack("<H", central[at + 10:at + 12])
        packed, plain, n, extra, note = struct.unpack("<IIHHH", central[at + 20:at + 34])
        offset, = struct.unpack("<I", central[at + 42:at + 46])
        name = central[at + 46:at + 46 + n].decode()
        field, stop = at + 46 + n, at + 46 + n + extra
        while field + 4 <= stop:
            kind, width = struct.unpack("<HH", central[field:field + 4])
            if kind == 1:
                values = iter(struct.unpack(f"<{width // 8}Q", central[field + 4:field + 4 + width // 8 * 8]))
                plain = next(values) if plain == FULL32 else plain
                packed = next(values) if packed == FULL32 else packed
                offset = next(values) if offset == FULL32 else offset
            field += 4 + width
        at = stop + note
        if not name.startswith(needed):
            continue
        if method:
            raise ValueError(f"{name} is compressed")
        n, extra = struct.unpack("<HH", read(offset + 26, 4))
        found[name] = (offset + 30 + n + extra, packed)
    return found


def entries(index: bytes) -> Iterator[dict]:
    """The entries of an index: JSON, after a sort key and a time in other tools' files."""
    for line in index.splitlines():
        if b"{" in line and not line.startswith(b"!"):
            yield json.loads(line[line.index(b"{"):])


def indexed(read: Callable[[int, int], bytes], size: int) -> Iterator[tuple[int, int, int]]:
    """The parts of a package's indexes: where the data of the member of the same name begins
    (-1 if there is none), and the part's offset and length. Each compressed block is one part."""
    members = directory(read, size, PARTS)
    blocks = {name.removesuffix(".idx") for name in members if name.endswith(".idx")}
    for name, (at, length) in members.items():
        stem = name.removesuffix(".gz").removesuffix(".cdx").removesuffix(".cdxj")
        if name.endswith(".idx"):
            for block in entries(read(at, length)):
                whole = members[f"indexes/{block['filename']}" if "filename" in block else f"{name.removesuffix('.idx')}.cdx.gz"]
                yield -1, whole[0] + int(block["offset"]), int(block["length"])
        elif name.startswith("indexes/") and stem != name and stem not in blocks:
            yield members.get(stem.replace("indexes/", "archive/") + ".warc.gz", (-1, 0))[0], at, length


def records(read: Callable[[int, int], bytes], size: int, start: int, at: int, length: int) -> Iterator[bytes]:
    """Every record that the part of an index at ``at`` lists, each read by its own range. Entries
    may name the member that holds their record; otherwise its data begins at ``start``."""
    members: dict[str, tuple[int, int]] = {}
    for entry in entries(_plain(read(at, length))):
        begin = start
        if "filename" in entry:
            members = members or directory(read, size, PARTS)
            begin = members[f"archive/{entry['filename']}"][0]
        yield _plain(read(begin + int(entry["offset"]), int(entry["length"])))


def _plain(data: bytes) -> bytes:
    return gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


def opened(path: str) -> pa.NativeFile:
    """The file at a path as Spark names it, for reads at any offset."""
    scheme, colon, rest = path.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem().open_input_file("/" + (rest if colon else path).lstrip("/"))
    store, name = fs.FileSystem.from_uri(("s3" if scheme == "s3a" else scheme) + ":" + quote(rest))
    return store.open_input_file(name)


def _members(rows: Iterator[tuple[str | None, str, bytes, str | None]]) -> Iterator[tuple[str, bytes]]:
    """Records gathered to members of about ``MEMBER`` bytes, each followed by its index."""
    data, index, number = bytearray(), [], 0
    for row in rows:
        record = gzip.compress(warc_record(*row), 6, mtime=0)
        index.append(json.dumps({"key": row[0], "offset": len(data), "length": len(record)}))
        data += record
        if len(data) >= MEMBER:
            yield f"archive/{number}.warc.gz", bytes(data)
            yield f"indexes/{number}.cdx", "\n".join(index).encode()
            data, index, number = bytearray(), [], number + 1
    if index:
        yield f"archive/{number}.warc.gz", bytes(data)
        yield f"indexes/{number}.cdx", "\n".join(index).encode()


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url",
                   payload: str = "html", least: int = 0) -> None:
    """Write one WARC record per row of ``pages`` into ZIP packages under ``path``.

    Of rows with equal payloads of at least ``least`` bytes, the one with the largest key
    is stored in full and the others refer to it. A null payload is empty, a null URL too; a
    row without a key is always stored in full.
    Packages are written by Spark's text writer, so any file system it knows will do, and
    a lost task is simply run again. Each task that the join deals rows to writes one package.
    """
    body = F.coalesce(payload, F.lit(""))
    # The key keeps its own type for the comparison: 10 is larger than 9.
    slim = pages.select(F.col(key).alias("key"), F.sha1(body).alias("sum"), F.octet_length(body).alias("size"))
    first = (slim.where(F.col("size") >= least).groupBy("sum").agg(F.max("key").alias("kept"), F.count("*").alias("n"))
             .where("n > 1").select("sum", "kept"))
    rows = (pages.select(F.col(key).alias("key"), F.col(url).alias("url"), body.alias("body"), F.sha1(body).alias("sum"))
            .join(first.hint("merge"), "sum", "left"))  # what repeats grows with the pages: never broadcast
    other = (F.octet_length("body") >= least) & (F.col("kept") != F.col("key"))
    ready = rows.select(F.col("key").cast("string"), F.coalesce("url", F.lit("")).alias("url"), "body",
                        F.when(other, F.col("kept").cast("string")).alias("refers_to"))

    def package(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((k, u, b.encode(), r) for batch in batches
                for k, u, b, r in zip(*(c.to_pylist() for c in batch.columns)))
        for chunk in zip_chunks(_members(rows), gap=1):
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.binary())], names=["value"])

    # The text writer ends each row with a line feed: the gap that zip_chunks allows for.
    (ready.mapInArrow(package, "value binary").select(F.col("value").cast("string")).write.text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records in the ZIP packages under ``path``: ``key``, ``url``, ``record_type``,
    ``refers_to``, ``payload_digest``, ``payload_bytes`` and ``payload`` (null for revisits).
    Other tools' records have no key, and their revisits refer to a URL. Payloads are given as
    they were sent.

    Packages may have any size: tasks share their members and read each record by its own
    range, through Arrow's file systems (local or mounted folders, HDFS, S3, GCS, Azure).
    """
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, size in zip(*(c.to_pylist() for c in batch.columns)):
                with opened(name) as file:
                    found = [(name, *x) for x in indexed(lambda at, n: file.read_at(n, at), size)]
                yield pa.RecordBatch.from_pylist([dict(zip(places.names, x)) for x in found], places)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, *place in zip(*(c.to_pylist() for c in batch.columns)):
                out, held = [], 0
                with opened(name) as file:
                    for record in records(lambda at, n: file.read_at(n, at), file.size(), *place):
                        warc, http, payload = parse_record(record)
                        again = warc["warc-type"] == "revisit"
                        length = int(http["content-length"]) if again and "content-length" in http else None if again else len(payload)
                        checksum = warc.get("warc-payload-digest", "").removeprefix("sha1:") or (None if again else digest(payload))
                        out.append((warc.get("x-page-key"), warc.get("warc-target-uri"), warc["warc-type"],
                                    warc.get("x-refers-to-key", warc.get("warc-refers-to-target-uri")), checksum, length,
                                    None if again else payload))
                        held += len(record)
                        if held >= MEMBER:
                            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x)) for x in out], schema)
                            out, held = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x)) for x in out], schema)

    places = pa.schema([("path", pa.string()), *((n, pa.int64()) for n in ("start", "at", "length"))])
    text = ("key", "url", "record_type", "refers_to", "payload_digest")
    schema = pa.schema([*((n, pa.string()) for n in text), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    # Only names and lengths are listed here. A fixed count keeps the short list of members spread out.
    listed = spark.read.format("binaryFile").load(path).select("path", "length")
    spread = (listed.mapInArrow(members, "path string, start long, at long, length long")
              .repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return spread.mapInArrow(unpack, ", ".join(f"{n} string" for n in text) + ", payload_bytes long, payload binary")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the whole ``pages`` table and list its records as read back."""
    path = new_path(spark)
    write_archives(spark.read.parquet(join_path(root, "pages.parquet")), path)
    back = read_archives(spark, path)
    return back.select(F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                       F.col("refers_to").cast("long").alias("refers_to"), "url")
