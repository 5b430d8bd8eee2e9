"""Key-name aliases per entity column, kept as data.

Vendors name the same field differently and rename keys over time. Each
standard column lists the payload keys that may carry it, in priority order.
A dotted alias (``order.id``) is key ``id`` of the object under ``order``.
"""

from __future__ import annotations

# Default aliases: every key the vendors are known to send, in priority order.
# ``state`` is a region for one vendor's orders, so it is no order-status alias.
ORDER_ALIASES = {
    "order_id": ["order_id", "orderId", "id", "orderRef", "order.id", "order"],
    "customer_id": ["customer_id", "customerId", "cust_id"],
    "vendor_id": ["vendor_id", "vendorId", "vendor"],
    "status": ["status", "order_status"],
    "gross_amount": ["amount", "total", "gross_amount", "total_amount", "totalAmount"],
    "currency": ["currency", "currency_code", "currencyCode", "ccy"],
    "created_at": ["created_at", "order_date", "createdAt", "created", "order.ts"],
    "updated_at": ["updated_at", "updatedAt", "modified_at", "ts"],
}

PAYMENT_ALIASES = {
    "payment_id": ["payment_id", "paymentId", "transaction_id", "id", "txRef", "txn"],
    "order_id": ["order_id", "orderId", "orderRef", "order.id", "order"],
    "status": ["status", "payment_status", "state", "payment_state"],
    "amount": ["amount", "amountPaid", "payment_amount", "total", "amount_paid", "amt"],
    "currency": ["currency", "currencyCode", "currency_code", "ccy"],
    "payment_method": ["payment_method", "method", "channel", "paymentMethod"],
    "attempted_at": ["attempted_at", "paid_at", "payment_date", "created_at", "createdAt", "paidAt", "timestamp"],
}

REFUND_ALIASES = {
    "refund_id": ["refund_id", "refundId", "id"],
    "order_id": ["order_id", "orderId", "orderRef", "order.id", "order"],
    "payment_id": ["payment_id", "paymentId"],
    "amount": ["amount", "refund_amount", "refundAmount", "amt"],
    "reason": ["reason", "refund_reason", "description"],
    "refunded_at": ["refunded_at", "refundedAt", "refund_date", "created_at", "ts"],
    "currency": ["currency", "currency_code", "currencyCode", "ccy"],
}

SHIPMENT_ALIASES = {
    "shipment_id": ["shipment_id", "shipmentId", "tracking", "id", "tracking_code"],
    "order_id": ["order_id", "orderId", "orderRef", "order.id", "order"],
    "carrier": ["carrier", "courier", "shipping_carrier"],
    "status": ["status", "shipment_status", "state"],
    "dispatched_at": ["dispatched_at", "dispatch_date", "shipped_at"],
    "delivered_at": ["delivered_at", "delivery_date", "completed_at"],
}

# Keys that may carry an order's item list, and the keys of an item.
ITEM_LIST_KEYS = ["items", "line_items"]
ITEM_ALIASES = {
    "product_id": ["sku", "productSku"],
    "quantity": ["qty", "quantity"],
    "unit_price": ["price", "unit_price"],
}

# The same for refunds, whose items have an amount of their own.
RETURN_LIST_KEYS = ["items", "refunded_items", "items_refunded"]
RETURN_ALIASES = {"product_id": ["sku", "productSku"], "quantity": ["qty", "quantity"], "amount": ["amount"]}

# Keys that may carry the time of a shipment's flat status.
STATUS_TIME_KEYS = ["updateTime", "update_time", "time", "ts"]

# Legacy order aliases: the shorter lists used with the batch-wide resolution
# rule, where ``state`` still counts as a status.
LEGACY_ORDER_ALIASES = {
    "order_id": ["order_id", "orderId", "id"],
    "customer_id": ["customer_id", "customerId", "cust_id"],
    "vendor_id": ["vendor_id", "vendorId", "vendor"],
    "status": ["status", "order_status", "state"],
    "gross_amount": ["amount", "total", "gross_amount", "total_amount"],
    "currency": ["currency", "currency_code"],
    "created_at": ["created_at", "order_date", "createdAt"],
    "updated_at": ["updated_at", "updatedAt", "modified_at"],
}

# Word contained in the event type that routes an event to each entity.
ENTITY_WORDS = {"orders": "order", "payments": "payment", "refunds": "refund", "shipments": "shipment"}

# Historical export file base names and the event type of their records.
EXPORT_FILE_EVENT_TYPES = {
    "orders_2023.json": "historical_order",
    "payments_2023.json": "historical_payment",
    "shipments_2023.json": "historical_shipment",
    "refunds_2023.json": "historical_refund",
}
UNKNOWN_EXPORT_EVENT_TYPE = "historical_unknown"

# Keys that may carry a historical record's event time, first present wins.
HISTORICAL_TIME_KEYS = ["created_at", "order_date", "payment_date", "shipped_at", "refund_date"]

# Keys that may carry the buyer's e-mail on an order-created event.
BUYER_EMAIL_KEYS = ["customer.email", "buyer.email", "buyerEmail", "email"]

# Legacy aliases of the other entities, used with the batch-wide rule.
LEGACY_PAYMENT_ALIASES = {
    "payment_id": ["payment_id", "paymentId", "transaction_id", "id"],
    "order_id": ["order_id", "orderId", "orderRef"],
    "status": ["status", "payment_status", "state"],
    "amount": ["amount", "amountPaid", "payment_amount", "total"],
    "currency": ["currency", "currencyCode", "currency_code"],
    "payment_method": ["payment_method", "method", "channel"],
    "attempted_at": ["attempted_at", "paid_at", "payment_date", "created_at", "createdAt"],
}

LEGACY_REFUND_ALIASES = {
    "refund_id": ["refund_id", "refundId", "id"],
    "order_id": ["order_id", "orderId", "orderRef"],
    "payment_id": ["payment_id", "paymentId"],
    "amount": ["amount", "refund_amount"],
    "reason": ["reason", "refund_reason", "description"],
    "refunded_at": ["refunded_at", "refundedAt", "refund_date", "created_at"],
    "currency": ["currency", "currency_code"],
}

LEGACY_SHIPMENT_ALIASES = {
    "shipment_id": ["shipment_id", "shipmentId", "tracking", "id"],
    "order_id": ["order_id", "orderId", "orderRef"],
    "status": ["status", "shipment_status", "state"],
    "carrier": ["carrier", "courier", "shipping_carrier"],
    "dispatched_at": ["dispatched_at", "dispatch_date", "shipped_at"],
    "delivered_at": ["delivered_at", "delivery_date", "completed_at"],
}
