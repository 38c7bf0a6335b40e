"""Declared schemas of the sources and the published tables.

These specs are the single description that staging, the column contract,
key, reference and bound checks, table comments and the data dictionary read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Source column names of the provider registry extract, in landed order.
REGISTRY_COLUMNS = (
    "codigoprestador", "nombreprestador", "codigohabilitacionsede", "nombresede", "tipoid",
    "numeroidentificacion", "naturalezajuridica", "ese", "municipio_prestador",
    "departamentoprestadordesc", "municipioprestadordesc", "direccionprestador",
    "email_prestador", "telefonoprestador", "municipiosede", "departamentodededesc",
    "municipiosededesc", "direcci_nsede", "email_sede", "t_lefonosede", "claseprestador",
    "fecha_corte_reps",
)

# Source column names of the installed-capacity extract, in landed order.
CAPACITY_COLUMNS = (
    "departamento", "municipio", "c_digo_prestador", "nombre_prestador", "nit_ips",
    "num_digito_verificion", "naturaleza", "c_digo_sede", "n_mero_sede", "nom_sede_ips",
    "gerente", "direcci_n", "email", "tel_fono", "nom_grupo_capacidad",
    "nom_descripcion_capacidad", "num_cantidad_capacidad_instalada", "fecha_corte", "fuente",
    "num_nivel_atencion",
)

# Dataset ids of the two extracts behind the paged API.
REGISTRY_DATASET = "prv1-a7k2"
CAPACITY_DATASET = "cap9-x3m4"

# Status labels of the run log.
STATUS_OK = "EXITOSO"
STATUS_WARN = "CON_ADVERTENCIAS"
STATUS_FAILED = "FALLIDO"

# Run-log targets.
TARGET_STG_REGISTRY = "stg_registry"
TARGET_STG_CAPACITY = "stg_capacity"
TARGET_FACT = "fact_capacity"
TARGET_REJECTS = "rejects"
TARGET_GLOBAL = "PIPELINE_GLOBAL"


def text_schema(columns, lead=(("ingest_ord", T.LongType()),), tail=(("loaded_at", T.TimestampNTZType()),)):
    """All-text schema of a source with its typed landing columns around it."""
    fields = [T.StructField(n, t, True) for n, t in lead]
    fields += [T.StructField(c, T.StringType(), True) for c in columns]
    fields += [T.StructField(n, t, True) for n, t in tail]
    return T.StructType(fields)


REGISTRY_SCHEMA = text_schema(REGISTRY_COLUMNS)
CAPACITY_SCHEMA = text_schema(CAPACITY_COLUMNS)

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType(), False),
    T.StructField("logged_at", T.TimestampNTZType(), False),
    T.StructField("target", T.StringType(), False),
    T.StructField("rows_read", T.LongType(), False),
    T.StructField("rows_inserted", T.LongType(), False),
    T.StructField("rows_rejected", T.LongType(), False),
    T.StructField("duration_s", T.IntegerType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("message", T.StringType(), False),
])


@dataclass(frozen=True)
class Column:
    name: str
    type: str                    # Spark SQL type of the stored column
    length: int | None = None    # declared maximum length in characters, for text
    nullable: bool = True
    comment: str | None = None
    identity: bool = False       # dense surrogate key assigned by the warehouse


@dataclass(frozen=True)
class TableSpec:
    name: str
    layer: str
    columns: tuple
    key: str | None = None
    parents: dict = field(default_factory=dict)   # column -> (parent table, parent column)
    comment: str | None = None

    @property
    def column_names(self):
        return [c.name for c in self.columns]

    def column(self, name):
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def struct(self):
        return T.StructType([T.StructField(c.name, T._parse_datatype_string(c.type), c.nullable)
                             for c in self.columns])


DIM_DEPARTMENT = TableSpec(
    "dim_department", "core",
    (Column("department_code", "string", 5, False, "Two-digit department code taken from the site municipality code"),
     Column("department_name", "string", 150, True, "Department name, upper-cased and trimmed")),
    key="department_code",
    comment="Departments, derived from the registry's site municipality codes",
)

DIM_MUNICIPALITY = TableSpec(
    "dim_municipality", "core",
    (Column("municipality_code", "string", 10, False, "Municipality code exactly as the registry sends it"),
     Column("municipality_name", "string", 150),
     Column("department_code", "string", 5)),
    key="municipality_code",
    parents={"department_code": ("dim_department", "department_code")},
    comment="Municipalities of the registry's provider sites",
)

DIM_PROVIDER = TableSpec(
    "dim_provider", "core",
    (Column("provider_id", "bigint", None, False, "Dense surrogate key, 1..n in order of first registry record", identity=True),
     Column("provider_code", "string", 50),
     Column("tax_id", "string", 20, True, "Tax id (NIT) as sent; natural key of the provider"),
     Column("provider_name", "string", 255, True, "Provider name, upper-cased and trimmed; NO REPORTA when missing"),
     Column("provider_class", "string", 100),
     Column("legal_nature", "string", 100),
     Column("municipality_code", "string", 10, True, "Municipality of the provider's first registry site")),
    key="provider_id",
    parents={"municipality_code": ("dim_municipality", "municipality_code")},
    comment="One row per registry tax id",
)

FACT_CAPACITY = TableSpec(
    "fact_capacity", "core",
    (Column("capacity_id", "bigint", None, False, identity=True),
     Column("provider_id", "bigint", None, False),
     Column("service_code", "string", 100, True, "Capacity group, as sent"),
     Column("service_name", "string", 500, True, "Capacity description, as sent"),
     Column("quantity", "int", None, True, "Installed units; junk, null and out-of-range text give 0"),
     Column("cutoff_date", "date", None, True, "Report cutoff date; null when the text names no real day")),
    key="capacity_id",
    parents={"provider_id": ("dim_provider", "provider_id")},
    comment="Installed capacity lines whose tax id matches a registry provider",
)

REJECTS = TableSpec(
    "rejects", "staging",
    (Column("reject_id", "bigint", None, False, identity=True),
     Column("reason", "string", 255),
     Column("source_table", "string", 100),
     Column("payload", "string"),
     Column("rejected_at", "timestamp_ntz"),
     Column("ingest_ord", "bigint", None, True, "Landing position of the record, to find it in the staged capacity table")),
    key="reject_id",
    comment="Quarantined capacity lines that match no provider, with their reasons",
)

CORE_TABLES = (DIM_DEPARTMENT, DIM_MUNICIPALITY, DIM_PROVIDER, FACT_CAPACITY, REJECTS)
SPECS = {s.name: s for s in CORE_TABLES}

# Reporting views with their output columns, for the data dictionary.
VIEW_COLUMNS = {
    "view_provider_profile": (("provider_name", "string"), ("tax_id", "string"), ("provider_class", "string"),
                              ("legal_nature", "string"), ("service_name", "string"), ("quantity", "int"),
                              ("cutoff_date", "date")),
    "view_freshness_status": (("provider_name", "string"), ("provider_class", "string"), ("service_name", "string"),
                              ("quantity", "int"), ("cutoff_date", "date"), ("freshness", "string")),
    "view_capacity_by_municipality": (("department_name", "string"), ("municipality_name", "string"),
                                      ("service_name", "string"), ("total_units", "bigint"),
                                      ("provider_count", "bigint")),
    "view_reject_summary": (("source_table", "string"), ("reason", "string"), ("reject_count", "bigint"),
                            ("last_rejected_at", "timestamp_ntz"), ("percent", "decimal(5,2)")),
}
