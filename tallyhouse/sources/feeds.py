"""Schemas of the two sales feeds and their mappings to the shared warehouse column names."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Source prices have sub-cent precision, which must be kept until the line total is rounded.
RAW_PRICE = DecimalType(18, 4)


@dataclass(frozen=True, eq=False)
class Feed:
    """A sales data source. Every field is nullable so that invalid rows reach validation.

    Attributes:
        name: Short name used in table and directory names.
        channel: The ``sales_channel`` value for this feed.
        schema: The twelve raw columns, in file order.
        shared_names: Mapping from raw to warehouse column names, where they differ.
        fault_country: The sentinel that the source system writes for a missing country.
        anonymous_id: The placeholder customer ID for sales without a customer.
    """

    name: str
    channel: str
    schema: StructType
    shared_names: Mapping[str, str]
    fault_country: str
    anonymous_id: str

    @property
    def columns(self) -> list[str]:
        """The raw column names, in file order."""
        return self.schema.fieldNames()

    @property
    def raw_table(self) -> str:
        """The name of the raw table of unprocessed source rows."""
        return f"raw_{self.name}_sales"

    @property
    def bronze_table(self) -> str:
        """The name of the streaming bronze table of raw rows with load timestamps."""
        return f"bronze_{self.name}_sales"

    @property
    def bronze_view(self) -> str:
        """The name of the SQL view over a build's raw rows with load timestamps."""
        return f"bronze_{self.name}"

    @property
    def silver_table(self) -> str:
        """The name of the silver table of cleaned sales."""
        return f"silver_{self.name}_sales"

    @property
    def updates_table(self) -> str:
        """The name of the table of incremental updates."""
        return f"{self.name}_sales_updates"

    @property
    def updates_schema(self) -> StructType:
        """The raw schema with a ``loaded_at`` timestamp appended."""
        return StructType(
            [*self.schema.fields, StructField("loaded_at", TimestampNTZType())]
        )

    def shared_name(self, raw_column: str) -> str:
        """Map one of this feed's raw column names to its warehouse column name."""
        return self.shared_names.get(raw_column, raw_column)

    def raw_name(self, shared_column: str) -> str:
        """Map a warehouse column name to this feed's raw column name."""
        return {self.shared_name(column): column for column in self.columns}[
            shared_column
        ]


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


WEB = Feed(
    name="web",
    channel="WEB",
    schema=_schema(
        order_id=StringType(),
        order_date=DateType(),
        customer_id=StringType(),
        customer_name=StringType(),
        country=StringType(),
        product_id=StringType(),
        category=StringType(),
        quantity=IntegerType(),
        unit_price=RAW_PRICE,
        payment_method=StringType(),
        order_status=StringType(),
        platform=StringType(),
    ),
    shared_names={"order_date": "sale_time"},
    fault_country="UNKNOWN",
    anonymous_id="CUST-GUEST",
)

POS = Feed(
    name="pos",
    channel="POS",
    schema=_schema(
        receipt_no=StringType(),
        sale_datetime=TimestampNTZType(),
        loyalty_card_no=StringType(),
        store_location=StringType(),
        country=StringType(),
        item_code=StringType(),
        department=StringType(),
        qty=IntegerType(),
        item_price=RAW_PRICE,
        tender_type=StringType(),
        register_no=StringType(),
        cashier_id=StringType(),
    ),
    shared_names={
        "receipt_no": "order_id",
        "sale_datetime": "sale_time",
        "loyalty_card_no": "customer_id",
        "item_code": "product_id",
        "department": "category",
        "qty": "quantity",
        "item_price": "unit_price",
        "tender_type": "payment_method",
    },
    fault_country="XX",
    anonymous_id="WALK-IN",
)

FEEDS = (WEB, POS)
CHANNELS = tuple(feed.channel for feed in FEEDS)
ANONYMOUS_IDS = tuple(feed.anonymous_id for feed in FEEDS)
