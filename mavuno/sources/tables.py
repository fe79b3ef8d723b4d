"""Declared schemas of the operational extracts and a reader that enforces them.

Every table is read with its schema declared up front, so a drifted extract
fails loudly at the scan instead of silently changing a report. Reads are
lazy: Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
QTY = T.DecimalType(14, 3)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "companies": _schema(
        ("id", T.LongType()),
        ("name", T.StringType()),
        ("customer_group_id", T.IntegerType()),
        ("latitude", T.DoubleType()),
        ("longitude", T.DoubleType()),
        ("zone", T.StringType()),
        ("created_at", TS),
    ),
    "order_headers": _schema(
        ("id", T.LongType()),
        ("company_id", T.LongType()),
        ("order_number", T.StringType()),
        ("order_date", T.DateType()),
        ("status", T.StringType()),
        ("cancellation_reason", T.StringType()),
        ("total_amount", MONEY),
        ("shipping_cost", MONEY),
        ("on_time_delivery", T.BooleanType()),
        ("dispatched_at", TS),
        ("created_at", TS),
        ("deleted_at", TS),
    ),
    "order_lines": _schema(
        ("id", T.LongType()),
        ("order_id", T.LongType()),
        ("product_unit_variant_id", T.LongType()),
        ("selling_price", MONEY),
        ("quantity_dispatched", QTY),
        ("quantity_rejected", QTY),
        ("cogs", MONEY),
        ("metadata", T.StringType()),
        ("updated_at", TS),
        ("deleted_at", TS),
    ),
    "unit_variants": _schema(
        ("id", T.LongType()),
        ("product_id", T.LongType()),
        ("grade", T.StringType()),
        ("unit", T.StringType()),
        ("buying_price", MONEY),
    ),
    "products": _schema(
        ("id", T.LongType()),
        ("name", T.StringType()),
        ("category_id", T.LongType()),
        ("shelf_life_days", T.IntegerType()),
    ),
    "product_storage": _schema(
        ("product_id", T.LongType()),
        ("storage", T.StringType()),
    ),
    "unit_weights": _schema(
        ("product_unit_variant_id", T.LongType()),
        ("weight_kg", QTY),
    ),
    "categories": _schema(
        ("id", T.LongType()),
        ("name", T.StringType()),
    ),
    "stock_adjustments": _schema(
        ("id", T.LongType()),
        ("product_unit_variant_id", T.LongType()),
        ("category", T.StringType()),
        ("reason", T.StringType()),
        ("quantity", QTY),
        ("created_at", TS),
        ("deleted_at", TS),
    ),
    "fleet_expenses": _schema(
        ("id", T.LongType()),
        ("reference", T.StringType()),
        ("vehicle_id", T.IntegerType()),
        ("driver_id", T.IntegerType()),
        ("date", T.DateType()),
        ("type", T.StringType()),
        ("cost", MONEY),
        ("first_mileage", QTY),
        ("last_mileage", QTY),
        ("total_mileage", QTY),
        ("notes", T.StringType()),
        ("status", T.StringType()),
        ("deleted_at", TS),
    ),
    "routes": _schema(
        ("id", T.LongType()),
        ("vehicle_id", T.IntegerType()),
        ("date", T.DateType()),
        ("type", T.StringType()),
        ("deleted_at", TS),
    ),
    "route_orders": _schema(
        ("id", T.LongType()),
        ("route_id", T.LongType()),
    ),
    "route_stops": _schema(
        ("id", T.LongType()),
        ("route_id", T.LongType()),
        ("stop_number", T.IntegerType()),
        ("company_id", T.LongType()),
        ("odometer", QTY),
    ),
    "vehicles": _schema(
        ("id", T.IntegerType()),
        ("registration_number", T.StringType()),
        ("vehicle_type", T.StringType()),
    ),
    "drivers": _schema(
        ("id", T.IntegerType()),
        ("user_id", T.IntegerType()),
        ("name", T.StringType()),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder: one Parquet file or folder per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


_checked: set[tuple[str, str]] = set()


def check_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise ValueError unless the stored table has every declared column with its declared type.

    Only file footers are read, once for each table and session.
    """
    path = table_path(data_dir, name)
    if (key := (spark.sparkContext.applicationId, path)) in _checked:
        return
    stored = dict(spark.read.parquet(path).dtypes)
    for field in SCHEMAS[name]:
        declared, found = field.dataType.simpleString(), stored.get(field.name, "missing")
        if found != declared:
            raise ValueError(f"table {name}: column {field.name} is {found}, not {declared}")
    _checked.add(key)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema, after comparing it with the stored one."""
    check_schema(spark, data_dir, name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy, memoised access to every table of one data folder.

    ``Tables(spark, data_dir).order_lines`` returns the declared-schema
    DataFrame; nothing is read until an action runs. Individual tables can be
    overridden (``with_table``) so a report can run on a repaired snapshot or
    a streamed micro-batch without re-reading the rest.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None, overrides: dict | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            if self.data_dir is None:
                raise KeyError(f"table {name} was not supplied")
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    @classmethod
    def of(cls, spark: SparkSession, source: "str | Tables") -> "Tables":
        """``source`` itself when it is already a ``Tables``, else the tables of the data folder ``source``."""
        return source if isinstance(source, Tables) else cls(spark, source)

    def with_derived(self, key: str, df: DataFrame) -> "Tables":
        """A copy whose derived table ``key`` (e.g. ``current_lines``) is ``df``, such as a written snapshot of it."""
        return Tables(self.spark, self.data_dir, {**self._cache, f"__{key}": df})

    def derived(self, key: str) -> DataFrame | None:
        """The derived table ``key`` where there is one."""
        return self._cache.get(f"__{key}")

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy whose table ``name`` is replaced by ``df``; derived caches are dropped."""
        base = {k: v for k, v in self._cache.items() if k in SCHEMAS}
        base[name] = df
        return Tables(self.spark, self.data_dir, base)

    def memo(self, key: str, build):
        """Memoise a derived DataFrame (e.g. current lines) for reuse within one plan."""
        k = f"__{key}"
        if k not in self._cache:
            self._cache[k] = build()
        return self._cache[k]
