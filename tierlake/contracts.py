"""Table contracts: one declaration per lake table.

A contract names a table's columns and declared types, its primary key, the
columns a row must have, the columns that must hold non-negative numbers, the
masks applied before publishing, the partition layout and the classification
label. Of a processed table the catalog shows ``catalog_columns`` (None: every declared column), with the
``protection`` of a sensitive one as its comment. Readers, casts, validation, dedup, masking and catalog registration are
all derived from it, so a new table needs a new contract and no new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Mask:
    """How a sensitive column is shown after cleaning.

    ``kind`` is ``"constant"`` (every row, NULLs included, shows ``token``) or
    ``"prefix"`` (the first ``keep`` characters of the raw text; NULL stays NULL).
    """

    column: str
    kind: str
    token: str = "REDACTED"
    keep: int = 2


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    non_negative: tuple[str, ...] = ()
    masks: tuple[Mask, ...] = ()
    partition_by: tuple[str, ...] = ()
    stamp_run_date: bool = True
    classification: str = "Internal"
    catalog_columns: tuple[str, ...] | None = None
    protection: dict[str, str] = field(default_factory=dict, compare=False, hash=False)
    derive_year_month_from: str | None = None
    raw_name: str | None = None
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def type_of(self, column: str) -> str:
        for c, t in self.columns:
            if c == column:
                return t
        raise KeyError(f"{self.name} has no column {column}")

    @property
    def source_name(self) -> str:
        """Name of the raw table this contract cleans."""
        return self.raw_name or f"{self.name}_raw"

    def ddl(self, columns: list[str] | None = None) -> str:
        cols = columns if columns is not None else self.column_names
        return ", ".join(f"`{c}` {self.type_of(c)}" for c in cols)


CUSTOMERS = TableContract(
    name="customers",
    columns=(
        ("customer_id", "STRING"),
        ("customer_unique_id", "STRING"),
        ("customer_zip_code_prefix", "STRING"),
        ("customer_city", "STRING"),
        ("customer_state", "STRING"),
    ),
    key=("customer_id",),
    required=("customer_id", "customer_unique_id"),
    masks=(
        Mask("customer_city", "constant", token="REDACTED"),
        Mask("customer_zip_code_prefix", "prefix", keep=2),
    ),
    partition_by=("ingestion_date",),
    classification="Confidential",
    protection={"customer_city": "Mask", "customer_zip_code_prefix": "Partial mask"},
)

ORDERS = TableContract(
    name="orders",
    columns=(
        ("order_id", "STRING"),
        ("customer_id", "STRING"),
        ("order_status", "STRING"),
        ("order_purchase_timestamp", "TIMESTAMP"),
        ("order_approved_at", "TIMESTAMP"),
        ("order_delivered_carrier_date", "TIMESTAMP"),
        ("order_delivered_customer_date", "TIMESTAMP"),
        ("order_estimated_delivery_date", "TIMESTAMP"),
    ),
    key=("order_id",),
    required=("order_id", "customer_id"),
    partition_by=("order_year", "order_month"),
    stamp_run_date=False,
    derive_year_month_from="order_purchase_timestamp",
    classification="Internal",
    catalog_columns=("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
)

ORDER_ITEMS = TableContract(
    name="order_items",
    columns=(
        ("order_id", "STRING"),
        ("order_item_id", "INT"),
        ("product_id", "STRING"),
        ("seller_id", "STRING"),
        ("shipping_limit_date", "TIMESTAMP"),
        ("price", "DOUBLE"),
        ("freight_value", "DOUBLE"),
    ),
    key=("order_id", "order_item_id"),
    required=("order_id", "product_id"),
    non_negative=("price", "freight_value"),
    partition_by=("ingestion_date",),
    classification="Internal",
    catalog_columns=("order_id", "order_item_id", "product_id", "price", "freight_value"),
)

PAYMENTS = TableContract(
    name="payments",
    columns=(
        ("order_id", "STRING"),
        ("payment_sequential", "INT"),
        ("payment_type", "STRING"),
        ("payment_installments", "INT"),
        ("payment_value", "DOUBLE"),
    ),
    key=("order_id", "payment_sequential"),
    required=("order_id",),
    non_negative=("payment_value",),
    partition_by=("ingestion_date",),
    classification="Confidential",
    protection={"payment_value": "Restricted access"},
)

PRODUCTS = TableContract(
    name="products",
    columns=(
        ("product_id", "STRING"),
        ("product_category_name", "STRING"),
        ("product_name_lenght", "INT"),
        ("product_description_lenght", "INT"),
        ("product_photos_qty", "INT"),
        ("product_weight_g", "INT"),
        ("product_length_cm", "INT"),
        ("product_height_cm", "INT"),
        ("product_width_cm", "INT"),
    ),
    key=("product_id",),
    required=("product_id",),
    partition_by=("ingestion_date",),
    classification="Public",
    catalog_columns=("product_id", "product_category_name"),
)

# The five processed tables in the order a full refresh builds them.
REFRESH_ORDER: tuple[TableContract, ...] = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS)

BASE_TABLES: dict[str, TableContract] = {c.name: c for c in REFRESH_ORDER}

# Curated tables: columns as written and, where it differs, as the catalog exposes them.
CURATED_TABLES: dict[str, dict] = {
    "customer_orders_summary": {
        "columns": (
            ("customer_id", "STRING"),
            ("total_orders", "BIGINT"),
            ("total_spent", "DOUBLE"),
            ("avg_order_value", "DOUBLE"),
            ("customer_city", "STRING"),
        ),
        "catalog_columns": ("customer_id", "total_orders", "total_spent", "avg_order_value"),
        "partition_by": (),
    },
    "order_details_enriched": {
        "columns": (
            ("order_id", "STRING"),
            ("customer_id", "STRING"),
            ("order_purchase_timestamp", "TIMESTAMP"),
            ("product_id", "STRING"),
            ("price", "DOUBLE"),
            ("freight_value", "DOUBLE"),
            ("product_category_name", "STRING"),
            ("total_price", "DOUBLE"),
        ),
        "catalog_columns": None,
        "partition_by": (),
    },
    "sales_metrics": {
        "columns": (
            ("total_revenue", "DOUBLE"),
            ("total_orders", "BIGINT"),
            ("avg_order_value", "DOUBLE"),
            ("order_year", "INT"),
            ("order_month", "INT"),
        ),
        "catalog_columns": None,
        "partition_by": ("order_year", "order_month"),
    },
}

# Classification label of each lake layer, stored as a database property.
LAYER_CLASSIFICATION = {
    "raw": "Confidential",
    "processed": "Internal",
    "curated": "Public",
    "reporting": "Internal",
}

# Retention limit of each layer in days.
LAYER_RETENTION_DAYS = {"raw": 30, "processed": 90, "curated": 365}
