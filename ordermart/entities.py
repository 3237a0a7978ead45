"""The four business entities and the mappings from vendor payload keys to their fields.

To support a new vendor alias, add its key to the field here. Keys are case-sensitive and
listed in priority order; dots denote nested keys.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

from ordermart import schemas
from ordermart.schemas import TableSpec


class FieldType(Enum):
    """How a field's value is parsed."""

    TEXT = auto()
    STATUS = auto()
    NUMBER = auto()
    TIME = auto()


@dataclass(frozen=True)
class Field:
    """A canonical field and its source keys.

    ``core_keys`` are the established aliases and ``feed_keys`` are those introduced by live vendor
    feeds. ``shared_key`` is a fallback that vendors also use for other purposes, so it applies
    only when its value is in ``vocabulary``.
    """

    name: str
    kind: FieldType
    core_keys: tuple[str, ...]
    feed_keys: tuple[str, ...] = ()
    shared_key: str | None = None
    vocabulary: tuple[str, ...] = ()

    @property
    def keys(self) -> tuple[str, ...]:
        return self.core_keys + self.feed_keys

    @property
    def all_keys(self) -> tuple[str, ...]:
        return (*self.keys, self.shared_key) if self.shared_key else self.keys


@dataclass(frozen=True)
class Entity:
    """A business record type. An event belongs to every entity whose name appears in its event type."""

    name: str
    fact: TableSpec
    business_time: str
    fields: tuple[Field, ...]
    line_keys: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.fact.required_column

    @property
    def record_columns(self) -> list[str]:
        """The columns of a normalised record: all fact table columns except the load timestamp."""
        return [name for name in self.fact.column_names if name != "_ingested_at"]

    @property
    def normalized(self) -> TableSpec:
        """The table that holds the latest normalised record for each id."""
        return self.fact.named(f"{self.name}s_normalized")

    def field_names(self, field_type: FieldType) -> list[str]:
        return [field.name for field in self.fields if field.kind is field_type]

    def with_core_keys(self) -> "Entity":
        """Return a copy of the entity with the feed keys removed from every field."""
        return replace(
            self, fields=tuple(replace(field, feed_keys=()) for field in self.fields)
        )

    def with_keys(self, keys_by_field: Mapping[str, Sequence[str]]) -> "Entity":
        """Return a copy of the entity with the source keys of the given fields overridden."""
        if unknown_fields := keys_by_field.keys() - {
            field.name for field in self.fields
        }:
            raise ValueError(
                f"{self.name} has no field {', '.join(sorted(unknown_fields))}"
            )
        fields = (
            replace(
                field,
                core_keys=tuple(keys_by_field.get(field.name, field.keys)),
                feed_keys=(),
            )
            for field in self.fields
        )
        return replace(self, fields=tuple(fields))


ORDER_STATUSES = ("created", "paid", "shipped", "delivered", "cancelled")

ORDER = Entity(
    "order",
    schemas.FACT_ORDERS,
    business_time="created_at",
    fields=(
        Field(
            "order_id",
            FieldType.TEXT,
            ("order_id", "orderId", "id"),
            ("orderRef", "order.id", "order"),
        ),
        Field(
            "customer_id",
            FieldType.TEXT,
            ("customer_id", "customerId", "cust_id"),
            ("user_id", "customerID"),
        ),
        Field("vendor_id", FieldType.TEXT, ("vendor_id", "vendorId", "vendor")),
        Field(
            "status",
            FieldType.STATUS,
            ("status", "order_status"),
            shared_key="state",
            vocabulary=ORDER_STATUSES,
        ),
        Field(
            "gross_amount",
            FieldType.NUMBER,
            ("amount", "total", "gross_amount", "total_amount"),
            ("totalAmount",),
        ),
        Field(
            "currency",
            FieldType.TEXT,
            ("currency", "currency_code"),
            ("currencyCode", "ccy"),
        ),
        Field(
            "created_at",
            FieldType.TIME,
            ("created_at", "order_date", "createdAt"),
            ("created", "order.ts"),
        ),
        Field(
            "updated_at",
            FieldType.TIME,
            ("updated_at", "updatedAt", "modified_at"),
            ("ts",),
        ),
        Field(
            "email",
            FieldType.TEXT,
            ("email",),
            ("buyerEmail", "customer.email", "buyer.email"),
        ),
    ),
    line_keys=("items", "line_items"),
)

PAYMENT = Entity(
    "payment",
    schemas.FACT_PAYMENTS,
    business_time="attempted_at",
    fields=(
        Field(
            "payment_id",
            FieldType.TEXT,
            ("payment_id", "paymentId", "transaction_id", "id"),
            ("txRef", "txn"),
        ),
        Field(
            "order_id", FieldType.TEXT, ("order_id", "orderId", "orderRef"), ("order",)
        ),
        Field(
            "status",
            FieldType.STATUS,
            ("status", "payment_status", "state"),
            ("payment_state",),
        ),
        Field(
            "amount",
            FieldType.NUMBER,
            ("amount", "amountPaid", "payment_amount", "total"),
            ("amount_paid", "amt"),
        ),
        Field(
            "currency",
            FieldType.TEXT,
            ("currency", "currencyCode", "currency_code"),
            ("ccy",),
        ),
        Field(
            "payment_method",
            FieldType.TEXT,
            ("payment_method", "method", "channel"),
            ("paymentMethod",),
        ),
        Field(
            "attempted_at",
            FieldType.TIME,
            ("attempted_at", "paid_at", "payment_date", "created_at", "createdAt"),
            ("paidAt", "timestamp"),
        ),
    ),
)

REFUND = Entity(
    "refund",
    schemas.FACT_REFUNDS,
    business_time="refunded_at",
    fields=(
        Field("refund_id", FieldType.TEXT, ("refund_id", "refundId", "id")),
        Field(
            "order_id", FieldType.TEXT, ("order_id", "orderId", "orderRef"), ("order",)
        ),
        Field("payment_id", FieldType.TEXT, ("payment_id", "paymentId")),
        Field(
            "amount",
            FieldType.NUMBER,
            ("amount", "refund_amount"),
            ("refundAmount", "amt"),
        ),
        Field(
            "currency",
            FieldType.TEXT,
            ("currency", "currency_code"),
            ("currencyCode", "ccy"),
        ),
        Field("reason", FieldType.TEXT, ("reason", "refund_reason", "description")),
        Field(
            "refunded_at",
            FieldType.TIME,
            ("refunded_at", "refundedAt", "refund_date", "created_at"),
            ("ts",),
        ),
    ),
    line_keys=("items", "refunded_items", "items_refunded"),
)

SHIPMENT = Entity(
    "shipment",
    schemas.FACT_SHIPMENTS,
    business_time="dispatched_at",
    fields=(
        Field(
            "shipment_id",
            FieldType.TEXT,
            ("shipment_id", "shipmentId", "tracking", "id"),
            ("tracking_code",),
        ),
        Field(
            "order_id",
            FieldType.TEXT,
            ("order_id", "orderId", "orderRef"),
            ("order.id",),
        ),
        Field("status", FieldType.STATUS, ("status", "shipment_status", "state")),
        Field("carrier", FieldType.TEXT, ("carrier", "courier", "shipping_carrier")),
        Field("status_at", FieldType.TIME, ("updateTime", "update_time", "time", "ts")),
        Field(
            "dispatched_at",
            FieldType.TIME,
            ("dispatched_at", "dispatch_date", "shipped_at"),
        ),
        Field(
            "delivered_at",
            FieldType.TIME,
            ("delivered_at", "delivery_date", "completed_at"),
        ),
    ),
)

ENTITIES = (ORDER, PAYMENT, REFUND, SHIPMENT)

# The fields of an order or refund line item.
LINE_FIELDS = (
    Field("sku", FieldType.TEXT, ("sku", "productSku")),
    Field("quantity", FieldType.NUMBER, ("qty", "quantity")),
    Field("unit_price", FieldType.NUMBER, ("price", "unit_price")),
)

# Payload key for a shipment's status history: an array of objects with a status and a timestamp.
SHIPMENT_HISTORY_KEY = "updates"
