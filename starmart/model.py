"""Table definitions for the warehouse.

Loads, constraint checks, file layout and SQL views are all derived from these definitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

BIGINT = LongType()
INT = IntegerType()
SMALLINT = ShortType()
TEXT = StringType()
DATE = DateType()
BOOLEAN = BooleanType()
MONEY = DecimalType(12, 4)
MONEY_TOTAL = DecimalType(22, 4)
FRACTION = DecimalType(5, 4)


def column(
    name: str, data_type: DataType, description: str | None = None
) -> StructField:
    """Create a field whose description becomes its comment in Parquet files and SQL views."""
    return StructField(
        name, data_type, metadata={"comment": description} if description else None
    )


@dataclass(frozen=True)
class Partitioning:
    """An integer partition column and the SQL expression that derives it."""

    column: str
    expression: str

    @classmethod
    def by_range_of(cls, key: str) -> Partitioning:
        """Partition by ranges of about a million keys, modulo 256 in case keys are sparse."""
        return cls("key_range", f"CAST(pmod(shiftright({key}, 20), 256) AS int)")


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and file layout.

    Large tables use ``subdivision`` as a second partition level, so that a change rewrites only a
    small subpartition. ``lookup_columns`` get Bloom filters, so point lookups can skip row groups.
    """

    name: str
    description: str
    fields: tuple[StructField, ...]
    partitioning: Partitioning | None = None
    subdivision: Partitioning | None = None
    sort_order: tuple[str, ...] = ()
    lookup_columns: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(list(self.fields))

    @property
    def columns(self) -> list[str]:
        return [struct_field.name for struct_field in self.fields]


@dataclass(frozen=True, eq=False, kw_only=True)
class StarTable(Table):
    """A fact or dimension table. Its first column is the primary key, and no column may be null.

    If ``generated_key`` is set, loads assign a surrogate primary key. If ``overwrites`` is set,
    later loads update the attributes of existing rows; otherwise the table is insert-only.
    ``grows`` marks tables that scale with business volume, which plans must not assume are small.
    """

    natural_key: tuple[str, ...]
    references: Mapping[str, StarTable] = field(default_factory=dict)
    generated_key: bool = True
    overwrites: bool = True
    grows: bool = True

    @property
    def primary_key(self) -> str:
        return self.fields[0].name

    @property
    def unique_keys(self) -> dict[str, list[str]]:
        """The columns of the primary key and of the natural key."""
        return {"primary": [self.primary_key], "natural": list(self.natural_key)}

    @property
    def numeric_keys(self) -> list[str]:
        """The unique keys that consist of a single BIGINT column."""
        single_column_keys = [
            key[0] for key in self.unique_keys.values() if len(key) == 1
        ]
        return [
            name for name in single_column_keys if self.schema[name].dataType == BIGINT
        ]

    @property
    def match_key(self) -> list[str]:
        """The merge key used to match incoming rows to existing rows."""
        return list(self.natural_key) if self.generated_key else [self.primary_key]

    @property
    def attributes(self) -> list[str]:
        """The columns that are in neither the primary key nor the merge key."""
        return [name for name in self.columns[1:] if name not in self.match_key]


DIM_DATE = StarTable(
    "dim_date",
    "Days on which something was ordered or shipped. Serves both date roles of the fact.",
    (
        column("date_key", BIGINT, "The day as the number YYYYMMDD."),
        column("full_date", DATE, "The day itself."),
        column("day_of_week", SMALLINT, "Monday is 1 and Sunday is 7."),
        column("day_name", TEXT, "English name of the weekday."),
        column("day_of_month", SMALLINT, "From 1."),
        column("day_of_year", SMALLINT, "From 1."),
        column(
            "week_of_year",
            SMALLINT,
            "ISO week, which can belong to a neighbouring year.",
        ),
        column("month_num", SMALLINT, "January is 1."),
        column("month_name", TEXT, "English name of the month."),
        column("quarter", SMALLINT, "Calendar quarter, from 1."),
        column("year", SMALLINT, "Calendar year, not the year of the ISO week."),
        column("is_weekend", BOOLEAN, "True on Saturday and Sunday."),
    ),
    sort_order=("date_key",),
    natural_key=("full_date",),
    generated_key=False,
    overwrites=False,
    grows=False,
)

DIM_CUSTOMER = StarTable(
    "dim_customer",
    "One row per customer, with the name and segment loaded last.",
    (
        column("customer_key", BIGINT, "Surrogate key."),
        column("customer_id", TEXT, "The source system's customer ID."),
        column("customer_name", TEXT, "Not unique."),
        column("segment", TEXT, "The kind of buyer."),
    ),
    subdivision=Partitioning.by_range_of("customer_key"),
    sort_order=("customer_key",),
    natural_key=("customer_id",),
)

DIM_PRODUCT = StarTable(
    "dim_product",
    "One row per pair of product ID and name, placed in the category tree.",
    (
        column("product_key", BIGINT, "Surrogate key."),
        column(
            "product_id", TEXT, "The source system's ID, which several names can share."
        ),
        column(
            "product_name", TEXT, "The product's name, which several IDs can share."
        ),
        column("category", TEXT, "Upper level of the category tree."),
        column("sub_category", TEXT, "Lower level of the category tree."),
    ),
    subdivision=Partitioning.by_range_of("product_key"),
    sort_order=("product_key",),
    natural_key=("product_id", "product_name"),
)

DIM_GEOGRAPHY = StarTable(
    "dim_geography",
    "One row per pair of postal code and city that goods are sent to.",
    (
        column("geography_key", BIGINT, "Surrogate key."),
        column(
            "postal_code", TEXT, "Text, so that leading zeros count. Can span cities."
        ),
        column("city", TEXT, "The same name can occur in several states."),
        column("state", TEXT, "The state that the city lies in."),
        column("region", TEXT, "The sales region."),
        column("country", TEXT, "Top of the geography hierarchy."),
    ),
    sort_order=("geography_key",),
    natural_key=("postal_code", "city"),
    grows=False,
)

DIM_SHIP_MODE = StarTable(
    "dim_ship_mode",
    "One row per way of shipping.",
    (
        column("ship_mode_key", BIGINT, "Surrogate key."),
        column("ship_mode", TEXT, "Name of the shipping service."),
    ),
    sort_order=("ship_mode_key",),
    natural_key=("ship_mode",),
    overwrites=False,
    grows=False,
)

FACT_ORDER_LINES = StarTable(
    "fact_order_lines",
    "One row per order line of the source system.",
    (
        column("order_line_key", BIGINT, "Surrogate key."),
        column(
            "source_row_id",
            BIGINT,
            "The source's ID of the line; corrections repeat it.",
        ),
        column("order_id", TEXT, "Shared by the lines of one order."),
        column("order_date_key", BIGINT, "The day the line was placed."),
        column("ship_date_key", BIGINT, "The day the line was shipped."),
        column("customer_key", BIGINT, "Who ordered."),
        column("product_key", BIGINT, "What was ordered."),
        column("geography_key", BIGINT, "Where it was sent."),
        column("ship_mode_key", BIGINT, "How it was sent."),
        column("sales", MONEY, "Revenue of the whole line, after discount."),
        column("quantity", SMALLINT, "Units; negative for a return."),
        column("discount", FRACTION, "A fraction: 0.2 means 20%."),
        column("profit", MONEY, "Profit of the whole line; negative for a loss."),
        column(
            "days_to_ship", SMALLINT, "Ship date minus order date; can be negative."
        ),
    ),
    partitioning=Partitioning(
        "order_year", "CAST(floor(order_date_key / 10000) AS int)"
    ),
    subdivision=Partitioning(
        "order_month", "CAST(pmod(floor(order_date_key / 100), 100) AS int)"
    ),
    sort_order=("order_date_key", "order_line_key"),
    lookup_columns=("customer_key", "product_key", "geography_key", "order_id"),
    natural_key=("source_row_id",),
    references={
        "order_date_key": DIM_DATE,
        "ship_date_key": DIM_DATE,
        "customer_key": DIM_CUSTOMER,
        "product_key": DIM_PRODUCT,
        "geography_key": DIM_GEOGRAPHY,
        "ship_mode_key": DIM_SHIP_MODE,
    },
)

DIM_RECOMMENDATIONS = StarTable(
    "dim_product_recommendations",
    "Notes about products gathered from the web. A product can have many, so aggregate them "
    "before joining them to sales.",
    (
        column("recommendation_key", BIGINT, "Surrogate key."),
        column("product_key", BIGINT, "The product that the note is about."),
        column("recommendation_date", DATE, "The day the note was last loaded."),
        column("recommendation_text", TEXT, "The note itself."),
        column(
            "recommendation_type", TEXT, "Which aspect of the product the note covers."
        ),
        column("source_url", TEXT, "The page that the note was drawn from."),
    ),
    subdivision=Partitioning.by_range_of("product_key"),
    sort_order=("product_key", "recommendation_key"),
    natural_key=("product_key", "recommendation_type", "source_url"),
    references={"product_key": DIM_PRODUCT},
)

# Dimensions that need a surrogate key lookup for each order line, in validation order.
KEYED_DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_GEOGRAPHY, DIM_SHIP_MODE)
DIMENSIONS = (DIM_DATE, *KEYED_DIMENSIONS)
ORDER_TABLES = (*DIMENSIONS, FACT_ORDER_LINES)
STAR_TABLES = (*ORDER_TABLES, DIM_RECOMMENDATIONS)

# The category hierarchy, and the columns that identify a product in reports. Rows with different
# IDs are reported as one product if all three columns match.
CATEGORY_PATH = ("category", "sub_category")
PRODUCT_COLUMNS = ("product_name", *CATEGORY_PATH)

# Maps each raw order line column to its header in CSV exports.
ORDER_HEADERS = {
    "row_id": "Row ID",
    "order_id": "Order ID",
    "order_date": "Order Date",
    "ship_date": "Ship Date",
    "ship_mode": "Ship Mode",
    "customer_id": "Customer ID",
    "customer_name": "Customer Name",
    "segment": "Segment",
    "country": "Country",
    "city": "City",
    "state": "State",
    "postal_code": "Postal Code",
    "region": "Region",
    "product_id": "Product ID",
    "product_name": "Product Name",
    "category": "Category",
    "sub_category": "Sub-Category",
    "sales": "Sales",
    "quantity": "Quantity",
    "discount": "Discount",
    "profit": "Profit",
}
ORDER_COLUMNS = tuple(ORDER_HEADERS)
ORDER_DATES = ("order_date", "ship_date")
MEASURES = ("sales", "quantity", "discount", "profit")
ORDER_FIELDS = (
    column("row_id", BIGINT),
    *(column(name, TEXT) for name in ORDER_COLUMNS[1:]),
)

# Lineage columns. Rows from the feed have a batch date; rows from CSV exports have a source file.
LINEAGE_FIELDS = (
    column("batch_date", DATE),
    column("file_id", BIGINT),
    column("file_path", TEXT),
    column("line_no", BIGINT, "Position in the feed, or record number in the file."),
)

# The fields of a product document entry, and the recommendation types needed for full coverage.
ENTRY_FIELDS = ("recommendation_type", "recommendation_text", "source_url")
RECOMMENDATION_TYPES = ("description", "use_case", "market_segment")
DOCUMENT_FIELDS = (
    column("product_key", BIGINT),
    column("product_name", TEXT),
    column(
        "recommendations",
        ArrayType(StructType([column(name, TEXT) for name in ENTRY_FIELDS])),
    ),
)

ORDER_FEED = Table(
    "order_feed",
    "Order lines as delivered, with cells as text. Lines of one batch_date form a batch.",
    (column("line_no", BIGINT), column("batch_date", DATE), *ORDER_FIELDS),
)

PRODUCT_NOTES = Table(
    "product_notes",
    "Product documents as collected. Documents of one run_date form a run.",
    (column("note_no", BIGINT), column("run_date", DATE), *DOCUMENT_FIELDS),
)

ORDER_FILES = Table(
    "order_files",
    "Archive of exported order CSV files, one per row, numbered in delivery order.",
    (column("file_id", BIGINT), column("content", BinaryType())),
)

NOTE_FILES = Table(
    "note_files",
    "Archive of collected JSON files, one per row, numbered in delivery order.",
    (column("file_id", BIGINT), column("content", TEXT)),
)
