"""Write pages to WARC archives, make single-stream archives seekable, and read records by index.

A ``.warc.gz`` stored as one gzip stream is not splittable: a single task must read it from the start.
``normalise_archives`` decompresses each such file once, writes every record as a separate gzip member, and lists the
members in a sidecar index. This allows random access to any record and lets many tasks read one archive in parallel.

Tasks stream the files through PyArrow, which supports mounted disks, HDFS and object stores.
"""

import base64
import gzip
import io
import json
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlake.errors import DataError, SetupError, SourceError
from hearthlake.files import Location
from hearthlake.llm.documents import materialize, sanitize_text
from hearthlake.llm.tasks import SLICE_BYTES, map_slices
from hearthlake.llm.warc_format import (
    RECORD_END,
    http_payload,
    matches_digest,
    new_file,
    open_file,
    payload_digest,
    read_block,
    read_header,
    serialize_record,
)
from hearthlake.operators.joins import join_lookup, apply_join_hint

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".idx"
INDEX_COLUMNS = "archive string, offset bigint, length bigint, record_id string, record_type string, url string"
# Number of archive bytes a task reads at a time.
SPLIT_BYTES = 8 << 20

_RECORD_COLUMNS = (
    "archive string, offset bigint, record_id string, record_type string, url string, page_id bigint, "
    "refers_to_record string, payload binary, payload_digest string, is_intact boolean"
)
# The standard WARC profile for identical-payload revisits, and the HTTP header written for every page.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
    level: int = 1,
) -> DataFrame:
    """Write one record per row (page_id, url, html) to single-stream archives in a new folder, and list the archives.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response and the others as revisits of it. Rows tied for the largest id are all responses, and null ids sort first.
    Null html becomes an empty payload, a null url becomes ``about:blank``, and whitespace in a url is percent-encoded.
    """
    output_dir = _create_output_folder(pages.sparkSession, folder)
    date = f"{(fetched_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        if (first_batch := next(batches, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():05}{ARCHIVE_SUFFIX}"
        n_records = 0
        with new_file(f"{output_dir}/{name}") as file:
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            for batch in chain([first_batch], batches):
                file.write(
                    compressor.compress(
                        b"".join(
                            _build_page_record(date, **row) for row in batch.to_pylist()
                        )
                    )
                )
                n_records += len(batch)
            file.write(compressor.flush())
        yield [{"archive": name, "n_records": n_records}]

    return materialize(
        map_slices(
            _add_revisit_targets(pages, min_revisit_bytes),
            write_partition,
            "archive string, n_records bigint",
        )
    ).rows


def normalise_archives(
    spark: SparkSession, source: str, folder: str, strict: bool = True, level: int = 4
) -> DataFrame:
    """Rewrite each archive in ``source`` to a new folder, with one gzip member per record and a sidecar index.

    Headers and blocks are copied byte for byte. An input archive may be one gzip stream or any number of members.
    Returns each ``archive`` with ``n_records`` and ``damage``, an error message that is null unless it is corrupt.
    Records before the corruption are kept. If ``strict``, a ``DataError`` is raised after all archives are processed.
    """
    if not Location(spark, source).exists():
        raise SourceError(f"there are no archives at {source}")
    output_dir = _create_output_folder(spark, folder)

    def normalise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        for batch in batches:
            yield [
                _normalise_archive(path, output_dir, level)
                for path in batch["path"].to_pylist()
            ]

    files = (
        spark.read.format("binaryFile")
        .load(source, pathGlobFilter=f"*{ARCHIVE_SUFFIX}")
        .select("path")
    )
    report = materialize(
        map_slices(
            files,
            normalise_partition,
            "archive string, n_records bigint, damage string",
        ),
        n_damaged=F.count("damage"),
        example=F.expr("min(archive || ': ' || damage)"),
    )
    if strict and report.measures["n_damaged"]:
        raise DataError(
            "{n_damaged} archives are damaged, such as {example}".format(
                **report.measures
            )
        )
    return report.rows


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read all sidecar indexes in a folder of normalised archives, using the ``INDEX_COLUMNS`` schema."""
    return spark.read.schema(INDEX_COLUMNS).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )


def read_records(
    spark: SparkSession, folder: str, index: DataFrame | None = None
) -> DataFrame:
    """Read the records listed in ``index`` (all by default), decompressing only their gzip members.

    ``payload`` is the content block without any HTTP header, and ``payload_digest`` is computed from it. ``is_intact``
    indicates whether that digest matches the record's declared SHA-1, if it has one. All three are null for revisits.
    """
    location = Location(spark, folder)
    source = location.qualified()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
        records, n_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            for record in _read_members(source, split["archive"], split["members"]):
                records.append(record)
                if (
                    n_bytes := n_bytes + len(record.get("payload", b"")) + 1024
                ) > SLICE_BYTES:
                    yield records
                    records, n_bytes = [], 0
        yield records

    splits = (
        (index or read_index(spark, folder))
        .groupBy("archive", F.expr(f"offset div {SPLIT_BYTES} AS split"))
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("members")
        )
    )
    # Set the partition count explicitly, since a split's row is tiny compared with the data it references.
    n_tasks = max(
        math.ceil(location.size() / (16 * SPLIT_BYTES)),
        spark.sparkContext.defaultParallelism,
    )
    return map_slices(splits.repartition(n_tasks), read_partition, _RECORD_COLUMNS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the records without ``payload``, but with the full payload's ``payload_bytes`` and ``payload_digest``.

    A revisit inherits both from the response it references, along with that response's page_id as ``refers_to``.
    These columns are null if the response is missing from ``records``.
    """
    records = materialize(
        records.withColumn(
            "payload_bytes", F.octet_length("payload").cast("bigint")
        ).drop("payload")
    ).rows
    inherited_columns = ["payload_bytes", "payload_digest", "is_intact"]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit).drop(*inherited_columns)
    non_revisits = records.filter(~is_revisit)
    responses = non_revisits.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *inherited_columns
    )
    responses = materialize(responses.dropDuplicates(["refers_to_record"]))
    resolved = join_lookup(
        revisits, apply_join_hint(responses), ["refers_to_record"], "left"
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _create_output_folder(spark: SparkSession, folder: str) -> str:
    location = Location(spark, folder)
    if location.children():
        raise SetupError(f"{folder} is not empty")
    location.make_folder()
    return location.qualified()


def _add_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each ``page`` with its ``sha1``, its ``payload`` and the ``original`` page it revisits, if any.

    Payloads are compared by digest without being shuffled. The result is joined back by page to avoid skew from
    identical payloads.
    """
    page = F.struct(
        F.col("page_id").cast("bigint").alias("id"),
        F.make_valid_utf8("url").alias("url"),
    )
    payloads = pages.select(
        page.alias("page"), sanitize_text("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("sha1", F.unhex(F.sha1("payload")))
    digests = materialize(
        payloads.filter(F.octet_length("payload") >= min_revisit_bytes).drop("payload")
    ).rows
    originals = digests.groupBy("sha1").agg(
        F.max("page").alias("original"), F.count("*").alias("n_pages")
    )
    originals = materialize(originals.filter("n_pages > 1").drop("n_pages"))
    revisits = join_lookup(
        digests,
        apply_join_hint(originals),
        ["sha1"],
        condition="NOT page.id <=> original.id",
    )
    return join_lookup(
        payloads,
        apply_join_hint(materialize(revisits.distinct())),
        ["page", "sha1"],
        "left",
    )


def _build_page_record(
    date: str, page: dict, sha1: bytes, payload: bytes, original: dict | None
) -> bytes:
    def build_record_id(page_ref: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_ref['id']} {sha1.hex()} {page_ref['url']!r}').urn}>"

    def build_target_uri(page_ref: dict) -> str:
        return re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page_ref["url"] or "about:blank",
        )

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": build_target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    return serialize_record(
        fields, _HTTP_HEADER % len(payload) + (b"" if original else payload)
    )


def _normalise_archive(path: str, folder: str, level: int) -> dict:
    """Rewrite and index one archive, holding only one compressed record in memory at a time."""
    name = path.rpartition("/")[2]
    report = {"archive": name, "n_records": 0}
    offset = 0
    # Commit the sidecar last so that an indexed archive is always fully written.
    with new_file(f"{folder}/{name}{INDEX_SUFFIX}") as sidecar, new_file(
        f"{folder}/{name}"
    ) as archive:
        try:
            for fields, member in _recompress_records(path, level):
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": len(member),
                    **_get_record_identifiers(fields),
                }
                sidecar.write(f"{json.dumps(entry)}\n".encode())
                offset += archive.write(member)
                report["n_records"] += 1
        except (DataError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            report["damage"] = str(error)
    return report


def _recompress_records(
    path: str, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Decompress an archive sequentially and recompress each record as a separate gzip member."""
    with open_file(path) as file, gzip.open(file) as stream:
        while header := read_header(stream):
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            chunks = chain([header.raw], read_block(stream, header), [RECORD_END])
            yield header.fields, b"".join(
                [*map(compressor.compress, chunks), compressor.flush()]
            )


def _get_record_identifiers(fields: dict[str, str]) -> dict:
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
    }


def _read_members(folder: str, archive: str, members: list[dict]) -> Iterator[dict]:
    start = members[0]["offset"]
    with open_file(f"{folder}/{archive}") as file:
        data = memoryview(
            file.read_at(members[-1]["offset"] + members[-1]["length"] - start, start)
        )
    for member in members:
        stream = io.BytesIO(
            zlib.decompress(
                data[member["offset"] - start :][: member["length"]], _GZIP_WBITS
            )
        )
        header = read_header(stream)
        fields = header.fields
        payload = b"".join(read_block(stream, header))
        record = {
            "archive": archive,
            "offset": member["offset"],
            **_get_record_identifiers(fields),
        }
        record["refers_to_record"] = fields.get("warc-refers-to")
        if "page-id" in fields:
            record["page_id"] = int(fields["page-id"])
        if record["record_type"] != "revisit":
            if fields.get("content-type", "").startswith("application/http"):
                payload = http_payload(payload)
            record |= {"payload": payload, "payload_digest": payload_digest(payload)}
            record["is_intact"] = matches_digest(
                fields.get("warc-payload-digest", ""), record["payload_digest"]
            )
        yield record
