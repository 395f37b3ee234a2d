"""A Spark data source for WARC archives.

Partitions are groups of whole files.  Filters on the record type and on other
header columns are pushed down: a record's header is parsed first, and the
payload of an unwanted record is neither decoded nor sent to Spark.  Nor is any
payload if the schema asked for has no ``payload``.
"""

from __future__ import annotations

import gzip
import io
import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.types import StructType

SCHEMA = (
    "record_type string, record_id string, target_uri string, payload_digest string, refers_to string, "
    "payload_bytes long, payload binary"
)
HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
# Archive bytes that one partition reads, and payload bytes that go to Spark at once.
PARTITION_BYTES = 64 << 20
BATCH_BYTES = 8 << 20


class Files(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


# Names that Hadoop has for stores, and what Arrow calls them.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def arrow_uri(path: str) -> str:
    """The path as Arrow takes it, from one as Spark lists it."""
    scheme, mark, rest = path.partition("://")
    if not mark:
        return path.removeprefix("file:")
    if scheme in ("wasb", "wasbs"):
        rest = rest.replace(".blob.", ".dfs.", 1)
    return f"{ARROW_SCHEMES.get(scheme, scheme)}://{rest}"


def open_archive(path: str) -> io.BufferedReader:
    """A file of any store that Arrow knows, unpacked if its name ends in ``.gz``."""
    store, inside = FileSystem.from_uri(arrow_uri(path))
    raw = io.BufferedReader(store.open_input_file(inside), 1 << 20)
    return gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw


def read_header(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header fields up to the next empty line, names in lower case."""
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.partition(b":")
        found[name.decode("latin-1").lower()] = value.strip().decode("utf-8", "replace")
    return found


def skip(stream: io.BufferedIOBase, size: int) -> None:
    while size > 0:
        size -= len(stream.read(min(size, 1 << 20))) or size


def read_records(stream: io.BufferedIOBase, wanted: dict[str, set], with_payload: bool) -> Iterator[dict]:
    """Records whose header columns have one of the ``wanted`` values."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"No WARC record starts with {version[:40]!r}")
        header = read_header(stream)
        left = int(header["content-length"])
        record = {column: header.get(name) for column, name in HEADERS.items()}
        if all(record[column] in values for column, values in wanted.items()):
            if header.get("content-type", "").startswith("application/http"):
                block = io.BytesIO(stream.read(left))
                block.readline()
                record["payload_bytes"] = int(read_header(block)["content-length"])
                if with_payload and record["record_type"] == "response":
                    record["payload"] = block.read()
                left = 0
            yield record
        skip(stream, left)


class WarcReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]):
        self.names = schema.names
        self.files = json.loads(options["files"])
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
            if values is None or len(f.attribute) != 1 or f.attribute[0] not in HEADERS:
                yield f
            else:
                self.wanted[f.attribute[0]] = self.wanted.get(f.attribute[0], values) & values

    def partitions(self) -> list[Files]:
        groups, held = [[]], 0
        for path, size in self.files:
            if groups[-1] and held + size > PARTITION_BYTES:
                groups.append([])
                held = 0
            groups[-1].append(path)
            held += size
        return [Files(paths) for paths in groups]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        kinds = {"payload": pa.binary(), "payload_bytes": pa.int64()}
        schema = pa.schema([(name, kinds.get(name, pa.string())) for name in self.names])
        rows, held = [], 0
        for path in partition.paths:
            with open_archive(path) as stream:
                for record in read_records(stream, self.wanted, "payload" in self.names):
                    rows.append({name: record.get(name) for name in self.names})
                    held += len(record.get("payload") or b"") + 500
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


class WarcSource(DataSource):
    """Reads the archives named by the option ``files``, a JSON list of paths and sizes."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)
