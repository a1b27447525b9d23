"""Reading tenant exports.

Every source kind has one canonical schema. Exports are read with column names
matched case-insensitively and each column cast to its canonical type, so
tenants whose files were written with other integer widths or name casing
still line up. A missing table is *absent* (it contributes no rows); any other
read failure is raised.

Two layouts are supported:

* a combined table per kind, ``<root>/<kind>.parquet``, holding all tenants
  with a ``customer_name`` column (optionally partitioned by it);
* one folder per tenant, ``{tenant: folder}``, each holding
  ``<folder>/<kind>.parquet`` without a tenant column; the tenant is tagged on
  read and the branches are unioned.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TENANT = "customer_name"

# Canonical column names and types of every export kind, in export order.
SOURCE_SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "core_user": [
        ("idst", T.LongType()),
        ("can_manage_subordinates", T.IntegerType()),
        ("valid", T.IntegerType()),
        ("register_date", T.TimestampType()),
    ],
    "core_setting_user": [
        ("id_user", T.LongType()),
        ("path_name", T.StringType()),
        ("value", T.StringType()),
    ],
    "learning_course": [
        ("idCourse", T.LongType()),
        ("name", T.StringType()),
        ("idCategory", T.LongType()),
        ("lang_code", T.StringType()),
        ("course_type", T.StringType()),
        ("difficult", T.StringType()),
        ("status", T.IntegerType()),
        ("create_date", T.LongType()),
    ],
    "learning_courseuser": [
        ("idUser", T.LongType()),
        ("idCourse", T.LongType()),
        ("status", T.IntegerType()),
        ("last_update", T.LongType()),
    ],
    "learning_course_rating_vote": [
        ("idUser", T.LongType()),
        ("idCourse", T.LongType()),
        ("rating", T.IntegerType()),
    ],
    "app7020_content": [
        ("id", T.LongType()),
        ("created", T.LongType()),
        ("contenttype", T.IntegerType()),
    ],
    "app7020_content_history": [
        ("idUser", T.LongType()),
        ("idContent", T.LongType()),
        ("viewed", T.LongType()),
    ],
    "app7020_content_rating": [
        ("idUser", T.LongType()),
        ("idContent", T.LongType()),
        ("rating", T.IntegerType()),
    ],
}

SOURCE_KINDS = tuple(SOURCE_SCHEMAS)

# The tenant list: one row per customer.
TENANTS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)


def source_schema(kind: str, with_tenant: bool = True) -> T.StructType:
    """The canonical Spark schema of an export kind."""
    fields = [T.StructField(TENANT, T.StringType())] if with_tenant else []
    fields += [T.StructField(name, dtype) for name, dtype in SOURCE_SCHEMAS[kind]]
    return T.StructType(fields)


def empty_source(spark: SparkSession, kind: str) -> DataFrame:
    """A typed empty frame for a kind that no tenant exports."""
    return spark.createDataFrame([], source_schema(kind))


def _is_missing_path(err: AnalysisException) -> bool:
    condition = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    return (condition() if condition else None) == "PATH_NOT_FOUND"


def try_read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet table, or None when the path does not exist."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return None
        raise


def _cast_to(column: Column, source_type: T.DataType, target: T.DataType) -> Column:
    if isinstance(target, T.TimestampType) and isinstance(source_type, T.StringType):
        return F.try_to_timestamp(column)
    return column.cast(target)


def conform(df: DataFrame, kind: str, with_tenant: bool = True) -> DataFrame:
    """Select the canonical columns of ``kind`` by case-insensitive name and cast them.

    Columns the export lacks come back as typed NULLs; extra columns are dropped.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    wanted = ([(TENANT, T.StringType())] if with_tenant else []) + SOURCE_SCHEMAS[kind]
    cols = []
    for name, dtype in wanted:
        field = by_lower.get(name.lower())
        if field is None:
            cols.append(F.lit(None).cast(dtype).alias(name))
        else:
            cols.append(_cast_to(F.col(f"`{field.name}`"), field.dataType, dtype).alias(name))
    return df.select(*cols)


def read_source(spark: SparkSession, root: str, kind: str) -> DataFrame | None:
    """One export kind for all tenants from ``<root>/<kind>.parquet``; None if absent."""
    df = try_read_parquet(spark, f"{root.rstrip('/')}/{kind}.parquet")
    return None if df is None else conform(df, kind)


def tag_tenant(df: DataFrame, tenant: str) -> DataFrame:
    """Add the constant tenant column in front of a single-tenant export."""
    return df.select(F.lit(tenant).alias(TENANT), *[F.col(f"`{c}`") for c in df.columns])


def union_tenants(frames: Mapping[str, DataFrame]) -> DataFrame | None:
    """Tag each tenant's export and stack them (duplicates are removed by the models)."""
    tagged = [tag_tenant(df, tenant) for tenant, df in frames.items()]
    if not tagged:
        return None
    return reduce(lambda a, b: a.unionByName(b), tagged)


def read_tenant_folders(spark: SparkSession, folders: Mapping[str, str], kind: str) -> DataFrame | None:
    """One export kind from per-tenant folders ``{tenant: folder}``; None if every tenant lacks it.

    Each tenant is read on its own with its own inferred schema, conformed to
    the canonical schema and tagged; tenants that lack the table are left out.
    """
    frames = {}
    for tenant, folder in folders.items():
        df = try_read_parquet(spark, f"{folder.rstrip('/')}/{kind}.parquet")
        if df is not None:
            frames[tenant] = conform(df, kind, with_tenant=False)
    return union_tenants(frames)


def read_tenants(spark: SparkSession, root: str) -> DataFrame:
    """The tenant list from ``<root>/tenants.parquet``."""
    df = spark.read.parquet(f"{root.rstrip('/')}/tenants.parquet")
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(
        *[F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in TENANTS_SCHEMA.fields]
    )


class Exports:
    """Lazy access to every export kind of one input location.

    ``Exports(spark, root)`` reads the combined layout; ``Exports(spark,
    folders={...}, tenants=...)`` the per-tenant layout, with the tenant list
    as a frame. ``get(kind)`` returns None when no
    tenant exports the kind; ``table(kind)`` returns a typed empty frame instead.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, folders: Mapping[str, str] | None = None,
                 overrides: Mapping[str, DataFrame | None] | None = None, tenants: DataFrame | None = None):
        if (root is None) == (folders is None):
            raise ValueError("give exactly one of root or folders")
        self.spark = spark
        self.root = root
        self.folders = dict(folders) if folders is not None else None
        self._tenants = tenants
        self._cache: dict[str, DataFrame | None] = dict(overrides or {})

    def with_tables(self, **tables: DataFrame | None) -> "Exports":
        """The same exports with some kinds replaced by given (conformed) frames."""
        return Exports(self.spark, self.root, self.folders, {**self._cache, **tables}, self._tenants)

    def get(self, kind: str) -> DataFrame | None:
        if kind not in self._cache:
            if self.root is not None:
                self._cache[kind] = read_source(self.spark, self.root, kind)
            else:
                self._cache[kind] = read_tenant_folders(self.spark, self.folders, kind)
        return self._cache[kind]

    def table(self, kind: str) -> DataFrame:
        df = self.get(kind)
        return empty_source(self.spark, kind) if df is None else df

    def tenants(self) -> DataFrame:
        if self._tenants is not None:
            return self._tenants
        if self.root is None:
            raise ValueError("per-tenant folders come without a tenant list; pass it as tenants")
        return read_tenants(self.spark, self.root)
