"""WARC archives: writing pages, normalising whole-file gzip, reading back.

Some writers compress an archive as one gzip stream, which no reader can enter
in the middle. The normaliser inflates such a stream once, writes every record
as a gzip member of its own and notes where each one starts in a sidecar index,
so that a record costs one seek. On the way repeated payloads become revisits.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import os
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.operators.images import ship_library
from pomona.session import new_work_dir
from pomona.sources.tables import read_table

SMALLEST_REVISIT = 100
LEVEL = 6
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_file(uri: str, mode: str):
    """A file of the shared storage, local or behind any filesystem that pyarrow
    knows, open for reading ("r") or writing ("w")."""
    if uri.startswith("file:") or "://" not in uri:
        path = "/" + uri.removeprefix("file:").lstrip("/") if uri.startswith("file:") else uri
        if mode == "w":
            os.makedirs(os.path.dirname(path), exist_ok=True)
        return open(path, mode + "b")
    from pyarrow import fs
    system, path = fs.FileSystem.from_uri(uri)
    if mode == "w":
        system.create_dir(os.path.dirname(path), recursive=True)
        return system.open_output_stream(path)
    return system.open_input_file(path)


def record_bytes(fields: dict[str, object], block: bytes) -> bytes:
    """One WARC record; fields without a value are left out."""
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (head.encode(), len(block), block)


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and block of every record of an inflated stream, one at a time."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        yield fields, stream.read(int(fields["Content-Length"]))


def payload_of(block: bytes) -> bytes:
    """What follows the HTTP header of a response."""
    return block.partition(b"\r\n\r\n")[2]


def _write_whole(folder: str, date: str):
    def write(batches):
        task = TaskContext.get()
        name = f"{folder}/pages-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz"
        stream, place = None, 0
        for batch in batches:
            rows = []
            for page, url, html in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html"))):
                if stream is None:
                    target = open_file(name, "w")
                    stream = gzip.GzipFile("", "wb", 1, target, mtime=0)
                payload = (html or "").encode("utf-8")
                digest = hashlib.sha256(payload).hexdigest()
                stream.write(record_bytes({
                    "WARC-Type": "response",
                    "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page}/{place}')}>",
                    "WARC-Date": date, "WARC-Target-URI": quote(url or f"urn:page:{page}", safe=":/?#[]@!$&'()*+,;=%"),
                    "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response",
                }, _HTTP % len(payload) + payload))
                rows.append((name, place, page, len(payload), digest))
                place += 1
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                names=["archive", "place", "page_id", "payload_bytes", "payload_digest"])
        if stream is not None:
            stream.close()
            target.close()
    return write


def write_whole_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write (``page_id``, ``url``, ``html``) rows as archives that are one gzip
    stream each, one per partition, and list their records.

    A null html is an empty payload. The list is stored, so that a lost executor
    does not write archives anew under other names.
    """
    ship_library(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
     .mapInArrow(_write_whole(f"{folder}/whole", date),
                 "archive string, place long, page_id long, payload_bytes long, payload_digest string")
     .write.parquet(f"{folder}/records"))
    return pages.sparkSession.read.parquet(f"{folder}/records")


def choose_revisits(records: DataFrame, smallest: int = SMALLEST_REVISIT) -> DataFrame:
    """``records`` with ``refers_to``: the page with the smallest id among equal
    payloads of at least ``smallest`` bytes, null for that page itself."""
    first = (records.where(F.col("payload_bytes") >= smallest).groupBy("payload_digest")
             .agg(F.min(F.struct("page_id", "archive", "place")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    own = F.struct("page_id", "archive", "place")
    return records.join(first, "payload_digest", "left").select(
        *records.columns, F.when(own != F.col("first"), F.col("first.page_id")).alias("refers_to"))


def normalise_archive(source, target, revisits: dict[int, int | None], pages: list[int]) -> list[dict]:
    """Rewrite one whole-file stream with a member per record; the index entries.

    ``revisits`` gives the page that a record's place refers to, if any; its
    payload is then left out. Only one record is held at a time.
    """
    index, offset = [], 0
    with gzip.GzipFile(fileobj=source) as stream:
        for place, (fields, block) in enumerate(read_records(io.BufferedReader(stream, 1 << 20))):
            fields.pop("Content-Length")
            entry = {"page_id": pages[place], "offset": offset}
            if revisits.get(place) is not None:
                fields |= {"WARC-Type": "revisit", "WARC-Profile": _REVISIT,
                           "WARC-Refers-To-Page": revisits[place],
                           "WARC-Payload-Bytes": len(payload_of(block))}
                block = block[:len(block) - len(payload_of(block))]
            member = gzip.compress(record_bytes(fields, block), LEVEL, mtime=0)
            target.write(member)
            offset += len(member)
            index.append(entry | {"length": len(member)})
    return index


def _normalise(folder: str):
    def normalise(table: pa.Table) -> pa.Table:
        rows = sorted(table.select(["place", "page_id", "refers_to"]).to_pylist(), key=lambda r: r["place"])
        source = table.column("archive")[0].as_py()
        name = f"{folder}/{os.path.basename(source).removesuffix('.warc.gz')}-{uuid.uuid4().hex[:8]}.warc.gz"
        with open_file(source, "r") as whole, open_file(name, "w") as target:
            index = normalise_archive(whole, target, {r["place"]: r["refers_to"] for r in rows},
                                      [r["page_id"] for r in rows])
        with open_file(f"{name}.index", "w") as sidecar:
            sidecar.write("".join(json.dumps(entry) + "\n" for entry in index).encode())
        return pa.table({"archive": [name], "records": pa.array([len(index)], pa.int64())})
    return normalise


def _spread(archives: DataFrame) -> DataFrame:
    """Deal archives over a fixed number of tasks: their names are few bytes, and
    adaptive execution would otherwise put the work behind them into one."""
    return archives.repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), "archive")


def normalise_archives(records: DataFrame, folder: str) -> DataFrame:
    """Rewrite the archives named in ``records``; one row per new archive, each
    with its index beside it."""
    (_spread(records).groupBy("archive").applyInArrow(_normalise(f"{folder}/members"), "archive string, records long")
     .write.parquet(f"{folder}/archives"))
    return records.sparkSession.read.parquet(f"{folder}/archives")


def _read(batches):
    for batch in batches:
        for name in batch.column("archive").to_pylist():
            with open_file(f"{name}.index", "r") as sidecar:
                index = [json.loads(line) for line in sidecar.read().decode().splitlines()]
            rows = []
            with open_file(name, "r") as archive:
                for entry in index:
                    archive.seek(entry["offset"])
                    member = zlib.decompress(archive.read(entry["length"]), wbits=31)
                    fields, block = next(read_records(io.BytesIO(member)))
                    payload, refers = payload_of(block), fields.get("WARC-Refers-To-Page")
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    if refers is None and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged record at {entry['offset']} in {name}")
                    rows.append((entry["page_id"], int(fields.get("WARC-Payload-Bytes", len(payload))), digest,
                                 fields["WARC-Type"], refers and int(refers), name, entry["offset"]))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 7, kinds)],
                names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "archive", "offset"])


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of normalised archives, found through their indexes; the
    payload of each response is checked against its digest."""
    ship_library(archives.sparkSession)
    return (_spread(archives.select("archive")).mapInArrow(_read, (
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
        "archive string, offset long")))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to archives, normalised and read back."""
    folder = new_work_dir(spark, "web-archives")
    records = write_whole_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(normalise_archives(choose_revisits(records), folder))
