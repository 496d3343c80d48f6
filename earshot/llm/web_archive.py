"""Writing pages as WARC files, making such files seekable, and reading them back.

Spark's text writer compresses a whole file as one gzip stream, from which no record can be
read alone. The normaliser inflates each stream once, writes every record as a gzip member
of its own and puts an index of offsets beside the file.
"""

from __future__ import annotations

import gzip
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import hashlib
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.joins import join_counted
from earshot.session import checkpoint_root

#: Smaller payloads are stored again rather than referred to.
LEAST_REVISIT_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_DATE = "2024-01-01T00:00:00Z"
BLOCK = 1 << 20


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", date: str = RECORD_DATE, records_per_file: int = 50_000) -> None:
    """Write a record for each page, as gzip streams of whole files.

    The payload is the page in UTF-8 (null: empty). Of equal payloads of at least
    ``LEAST_REVISIT_BYTES``, the one with the smallest id is a response; the others are
    revisit records that refer to it and hold no payload.
    """
    checkpoint_root(pages.sparkSession)
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(url_col, F.lit("")).alias("url"), html.alias("html"),
                        F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("bytes"))
    first = (rows.filter(F.col("bytes") >= LEAST_REVISIT_BYTES).groupBy("digest")
             .agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1").checkpoint())
    rows = join_counted(rows, first, ["digest"], "n", ["id", "url"], "left")
    revisit = F.coalesce(F.col("first") != F.col("id"), F.lit(False))

    def name(page: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes"), F.lit("\r\n\r\n"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("id")), F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: "), name(F.col("first"))))
        .otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.length(http) + F.when(revisit, 0).otherwise(F.col("bytes")), F.lit("\r\n\r\n"), http,
        F.when(revisit, "").otherwise(F.col("html")))
    (rows.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", "\r\n\r\n")
     .option("maxRecordsPerFile", records_per_file).text(folder))


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Each record of an inflated stream: its header fields (names in lower case), its header
    as it stands and its block."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = [line]
        while (line := stream.readline()).strip():
            head.append(line)
        fields = {k.strip().lower(): v.strip() for k, _, v in (h.decode(errors="replace").partition(":") for h in head[1:])}
        yield fields, b"".join(head) + b"\r\n", stream.read(int(fields["content-length"]))


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":" in path else f"file://{path}")


def _normalise(folder: str, level: int):
    target, root = _file_system(folder)

    def rewrite(path: str) -> tuple[str, int]:
        source, place = _file_system(path)
        name = re.sub(r"(\.warc|\.txt)?\.gz$", "", path.rsplit("/", 1)[-1]) + ".warc.gz"
        # Under a name of its own until it is whole: a task may run twice.
        draft, offset, index = f"{root}/_{uuid.uuid4().hex}", 0, []
        with source.open_input_stream(place, compression=None, buffer_size=BLOCK) as packed, \
                gzip.GzipFile(fileobj=packed) as plain, target.open_output_stream(draft, compression=None) as out:
            for fields, head, block in read_records(plain):
                squeeze = zlib.compressobj(level, zlib.DEFLATED, 31)
                member = squeeze.compress(head + block + b"\r\n\r\n") + squeeze.flush()
                out.write(member)
                index.append(json.dumps({"record_id": fields["warc-record-id"], "file": name,
                                         "offset": offset, "length": len(member)}))
                offset += len(member)
        with target.open_output_stream(f"{draft}.index") as out:
            out.write("".join(f"{line}\n" for line in index).encode())
        target.move(draft, f"{root}/{name}")
        target.move(f"{draft}.index", f"{root}/{name}.index.json")
        return name, len(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [rewrite(path) for path in batch["path"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.string()),
                                              pa.array([d[1] for d in done], pa.int64())], ["file", "records"])
    return run


def normalise_archives(spark: SparkSession, source: str, folder: str, level: int = 4) -> int:
    """Rewrite every ``.gz`` file of ``source`` in ``folder`` with one gzip member a record, and
    beside each an index ``*.index.json`` of record ids, offsets and lengths. Returns the
    number of records. Tasks open both folders themselves, so both must be on storage that
    all of them reach (a shared mount, or an address that pyarrow's file systems know).
    """
    target, root = _file_system(folder)
    target.create_dir(root, recursive=True)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    count = files.count()
    done = files.repartition(max(1, min(count, 10_000))).mapInArrow(_normalise(folder, level), "file string, records long")
    return done.agg(F.sum("records")).first()[0] or 0


PAYLOADS = "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string"


def _read_members(folder: str):
    source, root = _file_system(folder)

    def read(file, offset: int, length: int) -> dict:
        file.seek(offset)
        (fields, _, block), = read_records(gzip.GzipFile(fileobj=pa.BufferReader(file.read(length))))
        http, _, payload = block.partition(b"\r\n\r\n")
        kind = fields["warc-type"]
        revisit = kind == "revisit"
        return {"record_id": fields["warc-record-id"], "record_type": kind, "refers_to": fields.get("warc-refers-to"),
                "payload_bytes": int(re.search(rb"(?i)content-length: *(\d+)", http)[1]) if revisit else len(payload),
                "payload_digest": fields["warc-payload-digest"].partition(":")[2] if revisit
                else hashlib.sha256(payload).hexdigest()}

    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["file"] != name:
                    name, file = row["file"], source.open_input_file(f"{root}/{row['file']}")
                found.append(read(file, row["offset"], row["length"]))
            yield pa.RecordBatch.from_pylist(found, schema)
    return run


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of normalised archives, found through their indexes: ``record_id,
    record_type, refers_to, payload_bytes, payload_digest`` (SHA-256, computed from the
    payload; revisit records tell both of the payload they refer to)."""
    index = spark.read.schema("record_id string, file string, offset long, length long").option(
        "pathGlobFilter", "*.index.json").json(folder)
    return index.select("file", "offset", "length").mapInArrow(_read_members(folder), PAYLOADS)


def page_of(record_id: Column) -> Column:
    """The page id in a record id that ``write_archives`` made."""
    return F.nullif(F.regexp_extract(record_id, r"^<urn:page:(.*)>$", 1), F.lit("")).cast("long")
