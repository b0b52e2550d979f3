"""Monthly archives as a Spark data source, for batch and streaming reads.

Requests are appended to a folder of Parquet files (``log_requests``).  A read
fetches the archive of every request there, a range of requests per task, and a
streaming read goes on with the requests that came since.  Only request numbers
pass through Spark's driver.  The rows are those of landed replies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from rookery.schemas import ARCHIVE_RESPONSES
from rookery.sources.archives import DEFAULT_BASE_URL, archive_request_urls
from rookery.sources.fetch import Transport, fetch_attempts


def log_requests(requests: DataFrame, folder: str, base_url: str = DEFAULT_BASE_URL) -> None:
    """Append accepted requests to the folder that the source reads.

    A stream takes requests in the order of ``request_seq``, so later ones need higher numbers.
    """
    asked = archive_request_urls(requests, base_url).where("request_error IS NULL")
    asked.select("request_seq", "archive_url").write.mode("append").parquet(folder)


@dataclass
class RequestRange(InputPartition):
    """Requests numbered above ``after``, up to ``last``."""

    after: int
    last: int


@dataclass
class ArchiveFetcher:
    """Fetches ranges of logged requests."""

    folder: str
    transport: Transport
    requests_per_task: int
    max_attempts: int
    retry_wait: float

    def last_request(self) -> int:
        """The highest request number so far, or -1."""
        batches = ds.dataset(self.folder, format="parquet").to_batches(columns=["request_seq"])
        return max((pc.max(batch.column(0)).as_py() for batch in batches if batch.num_rows), default=-1)

    def ranges(self, after: int, last: int) -> list[RequestRange]:
        step = self.requests_per_task
        return [RequestRange(start, min(start + step, last)) for start in range(after, last, step)]

    def fetch(self, part: RequestRange) -> Iterator[tuple]:
        seq = ds.field("request_seq")
        chosen = (seq > part.after) & (seq <= part.last)
        for batch in ds.dataset(self.folder, format="parquet").to_batches(["request_seq", "archive_url"], filter=chosen):
            for number, url in zip(*(column.to_pylist() for column in batch.columns)):
                yield from fetch_attempts(number, url, self.transport, self.max_attempts, self.retry_wait)


class ArchiveReader(DataSourceReader):
    def __init__(self, fetcher: ArchiveFetcher):
        self.fetcher = fetcher

    def partitions(self) -> list[RequestRange]:
        # A read without requests still needs a partition, which is then empty.
        return self.fetcher.ranges(-1, self.fetcher.last_request()) or [RequestRange(-1, -1)]

    def read(self, partition: RequestRange) -> Iterator[tuple]:
        return self.fetcher.fetch(partition)


class ArchiveStreamReader(DataSourceStreamReader):
    """Offsets are request numbers: everything up to them has been fetched."""

    def __init__(self, fetcher: ArchiveFetcher):
        self.fetcher = fetcher

    def initialOffset(self) -> dict:
        return {"request_seq": -1}

    def latestOffset(self) -> dict:
        return {"request_seq": self.fetcher.last_request()}

    def partitions(self, start: dict, end: dict) -> list[RequestRange]:
        return self.fetcher.ranges(start["request_seq"], end["request_seq"])

    def read(self, partition: RequestRange) -> Iterator[tuple]:
        return self.fetcher.fetch(partition)


def register_archives(
    spark: SparkSession,
    transport: Transport,
    name: str = "archives",
    requests_per_task: int = 100,
    max_attempts: int = 3,
    retry_wait: float = 30.0,
) -> None:
    """Make ``spark.read.format(name).load(folder)`` and the same with ``readStream`` fetch the requests in ``folder``.

    A task that is repeated fetches again and gives its replies the same ids.
    """

    class Archives(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> StructType:
            return ARCHIVE_RESPONSES

        def _fetcher(self) -> ArchiveFetcher:
            return ArchiveFetcher(self.options["path"], transport, requests_per_task, max_attempts, retry_wait)

        def reader(self, schema: StructType) -> DataSourceReader:
            return ArchiveReader(self._fetcher())

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return ArchiveStreamReader(self._fetcher())

    spark.dataSource.register(Archives)
