"""The twelve operational tables: declared schemas, checked reads, flags.

Every table is read with its declared schema, never with inference, so a
plan's types do not depend on the files.  Before the read the schemas in all
file footers are merged and compared with the declaration; a missing or
unknown column or a different type fails the read instead of turning into
NULLs or being overlooked.

Integer flags become booleans right at the scan, each by the rule the jobs
apply to it: ``account.active`` and ``email_template.disabled`` are true
when non-zero; ``invoice_item.active``, ``lot_item.active`` and
``invoice.cash_discount`` are true only when exactly 1.  A NULL flag is
false.  Nothing else is changed and no row is dropped.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.session import hadoop_path

_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    """A nullable StructType from ``"name type, name type, ..."``."""
    fields = []
    for name, kind in re.findall(r"(\w+)\s+(\w+(?:\(\d+,\d+\))?)", spec):
        m = re.fullmatch(r"decimal\((\d+),(\d+)\)", kind)
        dtype = T.DecimalType(int(m[1]), int(m[2])) if m else _SIMPLE_TYPES[kind]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


MONEY = "decimal(16,4)"
TS = "timestamp_ntz"

# Declared layouts of the raw tables, as the jobs read them.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "account": _schema(
        f"id bigint, name string, active int, is_main int, payment_reminder_frequency int,"
        f" pickup_reminder_frequency int, created_on {TS}"
    ),
    "auction_parameters": _schema("account_id bigint, cash_discount decimal(5,2), reg_reminder_email int"),
    "email_template": _schema("account_id bigint, template string, disabled int"),
    "users": _schema(
        f"id bigint, account_id bigint, username string, email string, user_status_id int, flag int, created_on {TS}"
    ),
    "auction": _schema(
        f"id bigint, account_id bigint, sale_no bigint, name string, auction_status_id int,"
        f" auction_type string, start_date_gmt {TS}, created_on {TS}"
    ),
    "auction_cache": _schema(f"auction_id bigint, total_lots int, total_bidders int, modified_on {TS}"),
    "lot_item": _schema("id bigint, account_id bigint, name string, active int"),
    "auction_lot_item": _schema(
        f"id bigint, auction_id bigint, lot_item_id bigint, lot_num int, lot_status_id int, end_date_gmt {TS}"
    ),
    "invoice": _schema(
        f"id bigint, invoice_no bigint, account_id bigint, bidder_id bigint, invoice_status_id int,"
        f" bid_total {MONEY}, buyers_premium {MONEY}, tax {MONEY}, shipping_fees {MONEY},"
        f" extra_charges {MONEY}, total_payment {MONEY}, cash_discount int, created_on {TS}"
    ),
    "invoice_item": _schema(f"id bigint, invoice_id bigint, lot_item_id bigint, hammer_price {MONEY}, active int"),
    "auction_bidder": _schema(f"auction_id bigint, user_id bigint, bidder_num string, registered_on {TS}"),
    "reminder_attempt": _schema(
        f"attempt_id bigint, job string, account_id bigint, requested_at {TS}, received_at {TS},"
        f" last_run_local {TS}, script_interval_hours int"
    ),
}

TABLE_NAMES = tuple(RAW_SCHEMAS)


# Written as "not NULL and ..." (never NULL itself) so that a filter on the
# flag is pushed down to the Parquet scan as plain column predicates.
def _nonzero(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != 0)


def _exactly_one(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) == 1)


# Flag columns and the rule that turns each into a boolean.
FLAG_RULES: dict[str, dict[str, callable]] = {
    "account": {"active": _nonzero},
    "email_template": {"disabled": _nonzero},
    "invoice_item": {"active": _exactly_one},
    "lot_item": {"active": _exactly_one},
    "invoice": {"cash_discount": _exactly_one},
}


class SchemaMismatch(ValueError):
    """A table's files do not have the declared columns and types."""


def check_schema(name: str, found: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless ``found`` has exactly the declared columns."""
    declared = RAW_SCHEMAS[name]
    have = {f.name: f.dataType for f in found.fields}
    problems = [f"unknown column {c}" for c in have if c not in declared.fieldNames()]
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def normalise_flags(name: str, df: DataFrame) -> DataFrame:
    """Turn the integer flags of table ``name`` into booleans, in place."""
    rules = FLAG_RULES.get(name, {})
    if not rules:
        return df
    return df.withColumns({c: rule(c) for c, rule in rules.items()})


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


# Path, time of change and size of the tables already checked in this process.
_CHECKED: set[tuple[str, int, int]] = set()


def _merged_schema(spark: SparkSession, path: str, name: str) -> T.StructType:
    """The schema of all files of a table together."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path).schema
    except Exception as error:
        if "MERGE" in str(error).upper():
            raise SchemaMismatch(f"{name}: files with different types for one column") from error
        raise


def read_raw(spark: SparkSession, location: str, name: str, verify: bool = True) -> DataFrame:
    """Read one raw table with its declared schema, integer flags untouched.

    The footer check reads metadata only and runs again when the files change.
    """
    path = table_path(location, name)
    if verify:
        store, where = hadoop_path(spark, path)
        state = (path, store.getFileStatus(where).getModificationTime(), store.getContentSummary(where).getLength())
        if state not in _CHECKED:
            check_schema(name, _merged_schema(spark, path, name))
            _CHECKED.add(state)
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, location: str, name: str, verify: bool = True) -> DataFrame:
    """Read one table with its declared schema and normalised flags."""
    return normalise_flags(name, read_raw(spark, location, name, verify))


class Tables:
    """The bundle of operational tables every operator takes.

    Tables are read lazily on first use and cached on the bundle (the
    DataFrame plan, not the data).  Build one from a folder with
    :meth:`load`, or from DataFrames with :meth:`of`, which applies the same
    flag normalisation to raw integer flags.
    """

    def __init__(self, frames: dict[str, DataFrame] | None = None, loader=None):
        self._frames = dict(frames or {})
        self._loader = loader

    @classmethod
    def load(cls, spark: SparkSession, location: str, verify: bool = True) -> "Tables":
        return cls(loader=lambda name: read_table(spark, location, name, verify))

    @classmethod
    def of(cls, **raw: DataFrame) -> "Tables":
        return cls({name: normalise_flags(name, df) for name, df in raw.items()})

    def refreshed(self) -> "Tables":
        """The same tables as they are now: a loaded bundle lists its files again."""
        return Tables(loader=self._loader) if self._loader else self

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            if self._loader is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = self._loader(name)
        return self._frames[name]


def scan_tables(spark: SparkSession, location: str) -> DataFrame:
    """Read all twelve tables through the checked scan and count their rows.

    One row per table: ``table_name`` and ``row_count`` (repeats included).
    The counts are one aggregate per table, combined with a union, so the
    work is twelve parallel scans that each read no column data.
    """
    tables = Tables.load(spark, location)
    counts = [
        getattr(tables, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in TABLE_NAMES
    ]
    return reduce(DataFrame.unionByName, counts)
