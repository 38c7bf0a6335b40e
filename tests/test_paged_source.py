import json
import os
from pathlib import Path

import pytest

from capwarden import specs
from capwarden.sources import paged
from capwarden.sources.feed import land_feed_pages


class StoredPagesReader(paged.PagedApiReader):
    """Stands in for the API: pages are files, and a ``.fail`` file says how many requests of a page fail first."""

    def count(self):
        return sum(len(json.loads(p.read_text())) for p in (Path(self.url) / self.dataset).glob("*.json"))

    def page(self, offset, limit, attempt):
        fail, page = (Path(self.url) / self.dataset / f"{offset}.{kind}" for kind in ("fail", "json"))
        if fail.exists() and attempt <= int(fail.read_text()):
            raise OSError(f"made-up failure at offset {offset}, attempt {attempt}")
        return json.loads(page.read_text())[:limit] if page.exists() else []


class StoredPages(paged.PagedApiSource):
    @classmethod
    def name(cls):
        return "stored_pages"

    def reader(self, schema):
        return StoredPagesReader(schema, dict(self.options))


@pytest.fixture(scope="module")
def pages_dir(spark, data_root, tmp_path_factory):
    """Stores the landed records of the sf0.01 feed as page files of 500 records each."""
    root = os.path.join(data_root, "sf0.01")
    landed = land_feed_pages(spark.read.parquet(f"{root}/feed_pages.parquet"))
    out = tmp_path_factory.mktemp("api")
    for dataset in (specs.REGISTRY_DATASET, specs.CAPACITY_DATASET):
        rows = [r.asDict() for r in landed.filter(f"dataset_id = '{dataset}'").orderBy("record_ord").collect()]
        os.makedirs(out / dataset)
        for start in range(0, len(rows), 500):
            page = [{k: v for k, v in r.items() if v is not None and k not in ("dataset_id", "record_ord")}
                    for r in rows[start:start + 500]]
            (out / dataset / f"{start}.json").write_text(json.dumps(page), encoding="utf-8")
    return str(out), landed


def _read(spark, url, dataset, **opts):
    spark.dataSource.register(StoredPages)
    r = spark.read.format("stored_pages").option("url", url).option("dataset", dataset)
    r = r.option("pageSize", 500).option("retryWaitSeconds", 0)
    for k, v in opts.items():
        r = r.option(k, v)
    return r.load()


def test_reads_whole_dataset_in_parallel(spark, pages_dir):
    url, landed = pages_dir
    for dataset, cols in ((specs.REGISTRY_DATASET, specs.REGISTRY_COLUMNS),
                          (specs.CAPACITY_DATASET, specs.CAPACITY_COLUMNS)):
        df = _read(spark, url, dataset, maxPartitions=3)
        from pyspark.sql import functions as F
        assert df.select(F.spark_partition_id()).distinct().count() == 3
        want = landed.filter(f"dataset_id = '{dataset}'").selectExpr("record_ord AS ingest_ord", *cols)
        assert sorted(map(tuple, df.collect())) == sorted(map(tuple, want.collect()))


def test_limit_plans_only_needed_pages(spark, pages_dir):
    url, _ = pages_dir
    df = _read(spark, url, specs.REGISTRY_DATASET, limit=700)
    from pyspark.sql import functions as F
    assert df.count() == 700 and df.select(F.spark_partition_id()).distinct().count() == 2
    assert sorted(r.ingest_ord for r in df.select("ingest_ord").collect()) == list(range(700))


def test_flaky_page_is_retried(spark, pages_dir, tmp_path):
    url, _ = pages_dir
    import shutil
    copy = tmp_path / "api"
    shutil.copytree(url, copy)
    (copy / specs.REGISTRY_DATASET / "500.fail").write_text("2")
    assert _read(spark, str(copy), specs.REGISTRY_DATASET, maxRetries=3).count() > 500


def test_page_failing_every_retry_names_offset(spark, pages_dir, tmp_path):
    url, _ = pages_dir
    import shutil
    copy = tmp_path / "api"
    shutil.copytree(url, copy)
    (copy / specs.REGISTRY_DATASET / "500.fail").write_text("3")
    with pytest.raises(Exception, match="offset 500"):
        _read(spark, str(copy), specs.REGISTRY_DATASET, maxRetries=3).count()


def test_short_page_before_the_end_fails(spark, pages_dir, tmp_path):
    url, _ = pages_dir
    import shutil
    copy = tmp_path / "api"
    shutil.copytree(url, copy)
    total = sum(len(json.loads(p.read_text())) for p in (copy / specs.CAPACITY_DATASET).glob("*.json"))
    (copy / specs.CAPACITY_DATASET / "500.json").write_text("[]")
    with pytest.raises(Exception, match="offset 500"):
        _read(spark, str(copy), specs.CAPACITY_DATASET, total=total).count()


def test_empty_dataset_fails(spark, tmp_path):
    os.makedirs(tmp_path / "empty-set")
    with pytest.raises(Exception, match="no records"):
        _read(spark, str(tmp_path), "empty-set", columns="a").count()
