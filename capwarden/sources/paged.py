"""A Spark data source for a paged JSON API (limit/offset pages of record objects).

    spark.dataSource.register(PagedApiSource)
    df = (spark.read.format("paged_api")
          .option("url", "https://example.org/resource").option("dataset", "prv1-a7k2")
          .option("pageSize", 5000).option("total", 76395).load())

The driver only plans offset ranges; executors fetch their pages, retry
transient failures with back-off, and emit all-text rows with ``ingest_ord``
(the record's position in the dataset).  Pages are requested in a stable
order, every page but the last must be full, and a page that still fails
after the retries fails the job naming its offset.  ``limit`` plans only the
pages it needs (a quick look at the first records).  The number of partitions
is capped by ``maxPartitions`` because parallel requests no longer wait for
one another.

Pages are JSON arrays over HTTP GET with ``$limit``, ``$offset`` and
``$order``.  For another interface, override ``count`` and ``page`` of the
reader in a subclass.
"""

from __future__ import annotations

import json
import time
from urllib.parse import urlencode
from urllib.request import Request, urlopen

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import LongType, StringType, StructField, StructType

from capwarden import specs

DECLARED = {specs.REGISTRY_DATASET: specs.REGISTRY_COLUMNS, specs.CAPACITY_DATASET: specs.CAPACITY_COLUMNS}


class PageFetchError(RuntimeError):
    """A page still failed after every retry."""


class OffsetRange(InputPartition):
    """Consecutive page offsets of one task, and the end of the planned record range."""

    def __init__(self, offsets, end):
        super().__init__((list(offsets), end))
        self.offsets = list(offsets)
        self.end = end


def _get(url: str, dataset: str, query: dict, token: str | None) -> list:
    req = Request(f"{url.rstrip('/')}/{dataset}.json?{urlencode(query)}")
    if token:
        req.add_header("X-App-Token", token)
    with urlopen(req, timeout=60) as resp:
        return json.loads(resp.read().decode("utf-8"))


class PagedApiReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        options = {k.lower(): v for k, v in options.items()}
        self.schema = schema
        self.url = options["url"]
        self.dataset = options["dataset"]
        self.page_size = int(options.get("pagesize", 5000))
        self.max_retries = int(options.get("maxretries", 3))
        self.backoff = float(options.get("retrywaitseconds", 1.0))
        self.max_partitions = int(options.get("maxpartitions", 8))
        self.token = options.get("token")
        self.limit = int(options["limit"]) if options.get("limit") else None
        self.total = int(options["total"]) if options.get("total") else None

    def count(self) -> int:
        """How many records the dataset has, as its source counts them."""
        return int(next(iter(_get(self.url, self.dataset, {"$select": "count(*)"}, self.token)[0].values())))

    def page(self, offset: int, limit: int, attempt: int) -> list[dict]:
        """Up to ``limit`` records from ``offset`` on; an error makes the reader try again."""
        return _get(self.url, self.dataset, {"$limit": limit, "$offset": offset, "$order": ":id"}, self.token)

    def partitions(self):
        total = self.count() if self.total is None else self.total
        if self.limit is not None:
            total = min(total, self.limit)
        if total <= 0:
            raise PageFetchError(f"dataset {self.dataset} has no records")
        offsets = list(range(0, total, self.page_size))
        n = max(1, min(self.max_partitions, len(offsets)))
        size, extra = divmod(len(offsets), n)
        bounds, start = [], 0
        for i in range(n):
            end = start + size + (1 if i < extra else 0)
            bounds.append(OffsetRange(offsets[start:end], total))
            start = end
        return bounds

    def _fetch(self, offset: int, limit: int):
        last = None
        for attempt in range(1, self.max_retries + 1):
            try:
                return self.page(offset, limit, attempt)
            except Exception as err:
                last = err
                if attempt < self.max_retries:
                    time.sleep(self.backoff * attempt)
        raise PageFetchError(f"dataset {self.dataset}: page at offset {offset} failed after "
                             f"{self.max_retries} attempts: {last}")

    def read(self, partition: OffsetRange):
        names = [f.name for f in self.schema.fields if f.name != "ingest_ord"]
        for offset in partition.offsets:
            want = min(self.page_size, partition.end - offset)
            records = self._fetch(offset, want)
            if len(records) < want:
                raise PageFetchError(f"dataset {self.dataset}: page at offset {offset} returned "
                                     f"{len(records)} of {want} records")
            for i, rec in enumerate(records):
                yield (offset + i, *[None if rec.get(c) is None else
                                     (rec[c] if isinstance(rec[c], str) else json.dumps(rec[c]))
                                     for c in names])


class PagedApiSource(DataSource):
    """``format("paged_api")``: options url, dataset, pageSize, maxRetries, retryWaitSeconds,
    maxPartitions, token, total, limit and columns (comma-separated; the dataset's declared columns
    by default)."""

    @classmethod
    def name(cls):
        return "paged_api"

    def schema(self):
        cols = self.options.get("columns")
        names = [c.strip() for c in cols.split(",")] if cols else list(DECLARED.get(self.options.get("dataset"), ()))
        return StructType([StructField("ingest_ord", LongType(), False)]
                          + [StructField(c, StringType(), True) for c in names])

    def reader(self, schema: StructType):
        return PagedApiReader(schema, dict(self.options))


def register(spark) -> None:
    spark.dataSource.register(PagedApiSource)
