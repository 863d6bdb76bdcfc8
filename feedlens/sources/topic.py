"""A message topic stored as Parquet, read as a stream by offsets and no faster than asked.

The topic folder holds `topic_partition=<p>` folders of messages whose `topic_offset` runs from 0 without gaps, as a
broker archives them. A batch is a range of offsets per partition, planned on the driver from counts alone; tasks
read their ranges themselves. Spark keeps the ranges in the query's checkpoint, so a restart goes on exactly where
the last batch ended."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

FOLDER = "topic_partition="
BATCH = 10_000  # messages that a task holds at a time


class OffsetRange(InputPartition):
    """The messages of one topic partition from `begin` up to but not including `end`."""

    def __init__(self, partition: int, begin: int, end: int):
        self.partition, self.begin, self.end = partition, begin, end


class TopicReader(DataSourceStreamReader):
    """Offsets are the next one to read of each partition, by its number as text."""

    def __init__(self, options: dict[str, str], schema: StructType):
        self.folder, self.limit, self.schema = options["path"], int(options["messagesPerPartition"]), schema
        self.planned: dict[str, int] = json.loads(options.get("startingOffsets", "{}"))
        self.stored: dict[str, int] = {}

    def initialOffset(self) -> dict[str, int]:
        return {"-1": 0}  # an offset may not be empty, and a partition may be added later

    def count_stored(self) -> None:
        """Looks up how many messages each partition holds, from file footers."""
        system, root = FileSystem.from_uri(self.folder)
        for found in system.get_file_info(FileSelector(root)):
            if found.type == FileType.Directory and found.base_name.startswith(FOLDER):
                self.stored[found.base_name.removeprefix(FOLDER)] = ds.dataset(found.path, filesystem=system, format="parquet").count_rows()

    def latestOffset(self) -> dict[str, int]:
        if all(self.planned.get(p, 0) >= n for p, n in self.stored.items()):
            self.count_stored()
        self.planned = self.initialOffset() | {p: min(self.planned.get(p, 0) + self.limit, n) for p, n in self.stored.items()}
        return self.planned

    def partitions(self, start: dict[str, int], end: dict[str, int]) -> list[OffsetRange]:
        self.planned = {p: max(n, self.planned.get(p, 0)) for p, n in end.items()}
        return [OffsetRange(int(p), start.get(p, 0), n) for p, n in sorted(end.items()) if n > start.get(p, 0)]

    def read(self, partition: OffsetRange) -> Iterator[pa.RecordBatch]:
        system, root = FileSystem.from_uri(self.folder)
        stored = ds.dataset(f"{root}/{FOLDER}{partition.partition}", filesystem=system, format="parquet")
        offset, types = ds.field("topic_offset"), to_arrow_schema(self.schema)
        names = [n for n in self.schema.names if n != "topic_partition"]
        wanted = (offset >= partition.begin) & (offset < partition.end)
        # Read little ahead: by default, the scan would hold millions of messages.
        for batch in stored.to_batches(columns=names, filter=wanted, batch_size=BATCH, batch_readahead=1, fragment_readahead=1):
            number = pa.array([partition.partition] * len(batch), pa.int32())
            columns = {**dict(zip(names, batch.columns)), "topic_partition": number}
            yield pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) for f in types], schema=types)


class Topic(DataSource):
    @classmethod
    def name(cls) -> str:
        return "stored_topic"

    def streamReader(self, schema: StructType) -> TopicReader:
        return TopicReader(self.options, schema)


def topic_stream(spark: SparkSession, folder: str, schema: StructType, per_partition: int, start: dict[str, int] | None = None) -> DataFrame:
    """The topic in `folder` as a stream whose batches hold the next `per_partition` messages of every partition.

    `schema` has topic_partition, topic_offset and any of the stored columns. A query that resumes passes as `start`
    the offsets that its last finished batch reached."""
    spark.dataSource.register(Topic)
    return (spark.readStream.format("stored_topic").schema(schema).option("path", folder)
            .option("messagesPerPartition", per_partition).option("startingOffsets", json.dumps(start or {})).load())
