"""Declared schemas and rules of the stored tables.

Every live table wraps its business columns in the same envelope: ``id`` and
``_v`` first, then the business columns, then the ``created``, ``updated`` and
``deleted`` audit stamps. A history table has the same columns and holds the
superseded versions ``(id, _v)`` of the live rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Largest value of the unsigned 32-bit integer columns.
UNSIGNED_MAX = 4_294_967_295

ENVELOPE_HEAD = [StructField("id", LongType()), StructField("_v", LongType())]
ENVELOPE_TAIL = [
    StructField("created", TimestampNTZType()),
    StructField("updated", TimestampNTZType()),
    StructField("deleted", TimestampNTZType()),
]


@dataclass(frozen=True)
class TableSpec:
    """What a live table declares: columns, required values, ranges, lengths, keys.

    ``propagate_deleted``: a soft delete or restore rewrites ``deleted`` on all
    history rows of the id. ``cascade_history``: a hard delete also removes the
    id's history.
    """

    name: str
    business: tuple[StructField, ...]
    required: tuple[str, ...]
    max_length: dict[str, int] = field(default_factory=dict)
    references: dict[str, str] = field(default_factory=dict)
    unique_name: bool = False
    propagate_deleted: bool = False
    cascade_history: bool = True

    @property
    def schema(self) -> StructType:
        return StructType(ENVELOPE_HEAD + list(self.business) + ENVELOPE_TAIL)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def business_columns(self) -> list[str]:
        return [f.name for f in self.business]

    @property
    def history_name(self) -> str:
        return f"{self.name}_history"


ENVELOPE_REQUIRED = ("id", "_v", "created", "updated")

PRODUCT = TableSpec(
    name="product",
    business=(
        StructField("parent_id", LongType()),
        StructField("name", StringType()),
        StructField("multiplier", FloatType()),
    ),
    required=ENVELOPE_REQUIRED + ("name", "multiplier"),
    max_length={"name": 255},
    references={"parent_id": "product"},
    unique_name=True,
)

PRICE = TableSpec(
    name="price",
    business=(
        StructField("product_id", LongType()),
        StructField("date", TimestampNTZType()),
        StructField("price_in_cents", LongType()),
    ),
    required=ENVELOPE_REQUIRED + ("product_id", "date", "price_in_cents"),
    references={"product_id": "product"},
)

PURCHASE = TableSpec(
    name="purchase",
    business=(
        StructField("product_id", LongType()),
        StructField("date", DateType()),
        StructField("quantity", LongType()),
        StructField("total_price_in_cents", LongType()),
        StructField("included_costs_in_cents", LongType()),
    ),
    required=ENVELOPE_REQUIRED
    + ("product_id", "date", "quantity", "total_price_in_cents", "included_costs_in_cents"),
    references={"product_id": "product"},
)

PERSON = TableSpec(
    name="person",
    business=(
        StructField("family_name", StringType()),
        StructField("given_name", StringType()),
        StructField("middle_name", StringType()),
    ),
    required=ENVELOPE_REQUIRED + ("family_name",),
    max_length={"family_name": 50, "given_name": 50, "middle_name": 50},
    propagate_deleted=True,
    cascade_history=False,
)

SPECS = {s.name: s for s in (PRODUCT, PRICE, PURCHASE, PERSON)}

# Row image carried by the row-change log and by change feeds of person.
PERSON_IMAGE = PERSON.schema

ROW_CHANGES_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("commit_ts", TimestampNTZType()),
        StructField("received", TimestampNTZType()),
        StructField("database", StringType()),
        StructField("table", StringType()),
        StructField("op", StringType()),
        StructField("before", PERSON_IMAGE),
        StructField("after", PERSON_IMAGE),
    ]
)


def command_schema(spec: TableSpec, with_permission: bool = False) -> StructType:
    """Schema of a command feed for ``spec``: one command per ``seq``."""
    fields = [
        StructField("seq", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("received", TimestampNTZType()),
        StructField("op", StringType()),
        StructField("id", LongType()),
        StructField("expected_v", LongType()),
    ]
    if with_permission:
        fields.append(StructField("allow_delete", BooleanType()))
    fields += [
        StructField("assigned", ArrayType(StringType())),
        StructField("payload", StructType(list(spec.business))),
    ]
    return StructType(fields)


TABLE_SCHEMAS: dict[str, StructType] = {
    **{s.name: s.schema for s in SPECS.values()},
    **{s.history_name: s.schema for s in SPECS.values()},
    "person_commands": command_schema(PERSON),
    "product_commands": command_schema(PRODUCT),
    "purchase_commands": command_schema(PURCHASE, with_permission=True),
    "price_commands": command_schema(PRICE, with_permission=True),
    "row_changes": ROW_CHANGES_SCHEMA,
}
