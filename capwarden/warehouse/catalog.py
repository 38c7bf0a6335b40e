"""Table and column descriptions and the data dictionary, both read from the table specs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, types as T

from capwarden import specs
from capwarden.plans import views


def with_comments(df: DataFrame, table: str) -> DataFrame:
    """Attaches each declared column description as field metadata; Parquet keeps it with the data."""
    spec = specs.SPECS.get(table)
    if spec is None:
        return df
    declared = {c.name: c.comment for c in spec.columns}
    for name in df.columns:
        comment = declared.get(name)
        df = df.withMetadata(name, {"comment": comment} if comment else {})
    return df


def register_catalog(spark: SparkSession, wh, core: str = "core", staging: str = "staging",
                     as_of: dt.date | None = None) -> DataFrame:
    """Creates the two layers as catalog databases inside the warehouse folder and points them at the
    published versions, with their comments; the reporting views are kept in the core layer, for all sessions.

    A table published in several folders, as after an append, is a view over all of them.
    ``as_of`` is the day for which the freshness labels hold: by default that
    of the published run, or the day of each query if the run names none.
    Returns the registered tables and views.
    """
    layer_db = {"core": core, "staging": staging}
    for db in (core, staging):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{wh.root}/catalog/{db}'")
    listed = []
    for name, (path, _) in wh.current().items():
        spec = specs.SPECS.get(name)
        db = layer_db[spec.layer] if spec else staging
        old = {t.name: t.tableType for t in spark.catalog.listTables(db) if not t.isTemporary}
        if name in old:
            spark.sql(f"DROP {'VIEW' if old[name] == 'VIEW' else 'TABLE'} {db}.{name}")
        paths = path if isinstance(path, list) else [path]
        if len(paths) == 1:
            spark.catalog.createTable(f"{db}.{name}", path=paths[0], source="parquet",
                                      schema=spark.read.parquet(paths[0]).schema,
                                      description=spec.comment if spec else None)
        else:
            parts = " UNION ALL ".join(f"SELECT * FROM parquet.`{p}`" for p in paths)
            spark.sql(f"CREATE VIEW {db}.{name} AS {parts}")
        listed.append((db, name, "TABLE", spec.comment if spec else None))
    day = as_of or wh.as_of()
    tables = {"fact": f"{core}.fact_capacity", "providers": f"{core}.dim_provider", "municipalities": f"{core}.dim_municipality",
              "departments": f"{core}.dim_department", "rejects": f"{staging}.rejects",
              "as_of": f"DATE'{day}'" if day else "current_date()"}
    for name, statement in views.VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {core}.{name} AS {statement.format(**tables)}")
        listed.append((core, name, "VIEW", None))
    return spark.createDataFrame(listed, "database string, name string, kind string, comment string")


def _type_label(field: T.StructField, column) -> str:
    if column is not None and column.length and isinstance(field.dataType, T.StringType):
        return f"varchar({column.length})"
    if isinstance(field.dataType, T.StringType):
        return "string"
    return field.dataType.simpleString()


def data_dictionary(spark: SparkSession, current: dict) -> DataFrame:
    """One row per column of each published core table and each view, ordered by object and position.

    Types come from the stored schema, lengths, keys, identity and
    descriptions from the specs; the stored field comment wins when present.
    """
    rows = []
    for name, (path, _) in sorted(current.items()):
        spec = specs.SPECS.get(name)
        if spec is None:
            continue
        path = path[0] if isinstance(path, list) else path
        for pos, field in enumerate(spark.read.parquet(path).schema.fields, start=1):
            col = next((c for c in spec.columns if c.name == field.name), None)
            rows.append(("TABLE", f"{spec.layer}.{name}", pos, field.name, _type_label(field, col),
                         int(bool(field.nullable if col is None else col.nullable)),
                         int(bool(col and col.identity)), int(spec.key == field.name),
                         int(field.name in spec.parents),
                         field.metadata.get("comment") or (col.comment if col else None)))
    for view, cols in sorted(specs.VIEW_COLUMNS.items()):
        for pos, (cname, ctype) in enumerate(cols, start=1):
            rows.append(("VIEW", f"core.{view}", pos, cname, ctype, 1, 0, 0, 0, None))
    schema = ("object_type string, object_name string, position int, column_name string, data_type string, "
              "is_nullable int, is_identity int, is_primary_key int, is_foreign_key int, description string")
    return spark.createDataFrame(rows, schema).orderBy("object_name", "position")


def table_comments(spark: SparkSession, current: dict) -> DataFrame:
    """Descriptions as stored with each published table: one row per described table or column."""
    rows = []
    for name, (path, _) in sorted(current.items()):
        spec = specs.SPECS.get(name)
        if spec is None:
            continue
        if spec.comment:
            rows.append((name, None, spec.comment))
        path = path[0] if isinstance(path, list) else path
        for field in spark.read.parquet(path).schema.fields:
            if field.metadata.get("comment"):
                rows.append((name, field.name, field.metadata["comment"]))
    return spark.createDataFrame(rows, "table_name string, column_name string, comment string")


def run_table_comments(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the model from the extracts under ``root`` and shows the stored descriptions."""
    from capwarden.sources.tables import read_table
    from capwarden.warehouse.refresh import full_refresh
    from capwarden.warehouse.store import Warehouse

    wh = Warehouse.fresh(spark, "catalog")
    full_refresh(wh, read_table(spark, root, "provider_sites"), read_table(spark, root, "capacity_reports"))
    return table_comments(spark, wh.current())


def run_data_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the model from the extracts under ``root`` and lists its columns."""
    from capwarden.sources.tables import read_table
    from capwarden.warehouse.refresh import full_refresh
    from capwarden.warehouse.store import Warehouse

    wh = Warehouse.fresh(spark, "catalog")
    full_refresh(wh, read_table(spark, root, "provider_sites"), read_table(spark, root, "capacity_reports"))
    return data_dictionary(spark, wh.current())


def run_warehouse_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the model from the extracts under ``root`` and registers its catalog."""
    from capwarden.sources.tables import read_table
    from capwarden.warehouse.refresh import full_refresh
    from capwarden.warehouse.store import Warehouse

    wh = Warehouse.fresh(spark, "catalog")
    full_refresh(wh, read_table(spark, root, "provider_sites"), read_table(spark, root, "capacity_reports"))
    return register_catalog(spark, wh, "capwarden_core", "capwarden_staging")
