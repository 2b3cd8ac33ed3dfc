"""Table definitions for the star schema."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A warehouse table: its name and its columns in DDL form."""

    name: str
    columns: str
    day_column: str | None = None
    """The date column used to load and overwrite rows in tables with daily loads."""
    added_columns: tuple[str, ...] = ()
    """Columns missing from legacy tables that predate this library. They are null in legacy rows."""

    @classmethod
    def shaped_like(cls, name: str, df: DataFrame) -> Table:
        """Build a table definition from the schema of ``df``, for columns that depend on the input."""
        return cls(name, df.schema.toDDL().replace(" NOT NULL", ""))

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` in schema order and cast them to its types."""
        return df.select(*self.schema.names).to(self.schema)


@dataclass(frozen=True)
class Dimension:
    """A dimension with a surrogate key, and the staging table for each load's members."""

    table: Table
    staging: Table
    id_column: str
    keys: tuple[str, ...]

    def member_hash(self) -> Column:
        """Hash the natural key to distinguish members stored under the same surrogate key."""
        return F.xxhash64(*self.keys).alias("member_hash")


_FIRST_SEEN_COLUMNS = "run_date date, file_id bigint, row_no bigint"
_CALENDAR_COLUMNS = (
    "date_id date, cal_year int, cal_month int, cal_day int, weekday_name string"
)

EXPENSE_TYPES = Dimension(
    table=Table("dim_expense_type", "expense_type_id bigint, expense_name string"),
    staging=Table(
        "staged_expense_types", f"expense_name string, {_FIRST_SEEN_COLUMNS}"
    ),
    id_column="expense_type_id",
    keys=("expense_name",),
)
PRODUCTS = Dimension(
    table=Table(
        "dim_product", "product_id bigint, product_name string, unit_price double"
    ),
    staging=Table(
        "staged_products",
        f"product_name string, unit_price double, {_FIRST_SEEN_COLUMNS}",
    ),
    id_column="product_id",
    keys=("product_name", "unit_price"),
)
CALENDAR = Table("dim_time", _CALENDAR_COLUMNS)
STAGED_DATES = Table("staged_dates", f"{_CALENDAR_COLUMNS}, run_date date")

# Every new fact records the run that loaded it and a hash of the dimension member it references.
_PROVENANCE_COLUMNS = "run_date date, member_hash bigint"
EXPENSE_FACTS = Table(
    "fact_expense",
    f"date_id date, branch_id bigint, expense_type_id bigint, amount_spent double, {_PROVENANCE_COLUMNS}",
    day_column="run_date",
    added_columns=("run_date", "member_hash"),
)
# Facts for the same branch and run come from the same files, and are overwritten together.
BRANCH_RUN_KEY = ("run_date", "branch_id")
# The grain of the inventory facts: a valid table has one row per key.
SNAPSHOT_KEY = ("date_id", "branch_id", "product_id")
INVENTORY_FACTS = Table(
    "fact_inventory",
    f"date_id date, branch_id bigint, product_id bigint, stock_level bigint, {_PROVENANCE_COLUMNS}",
    day_column="run_date",
    added_columns=("run_date", "member_hash"),
)
