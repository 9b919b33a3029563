"""Column names and schemas for the input tables and the alert feed."""

VENDOR = "canonical_vendor_id"
ITEM = "canonical_line_item_id"

HEADER_COLUMNS = (
    "invoice_id",
    VENDOR,
    "invoice_date",
    "due_date",
    "period_start_date",
    "period_end_date",
    "total_amount",
)
LINE_COLUMNS = (
    "invoice_id",
    "line_item_id",
    ITEM,
    "period_start_date",
    "period_end_date",
    "total_amount",
    "description",
)
ALERT_COLUMNS = (
    "alert_date",
    "alert_text",
    "alert_type",
    "alert_location",
    "invoice_id",
    VENDOR,
)

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

HEADER_SCHEMA = (
    f"invoice_id string, {VENDOR} string, invoice_date date, due_date date, "
    f"period_start_date date, period_end_date date, total_amount {AMOUNT_TYPE}"
)
ALERT_SCHEMA = (
    "alert_date date, alert_text string, alert_type int, alert_location int, "
    f"invoice_id string, {VENDOR} string"
)
FEED_SCHEMA = f"{ALERT_SCHEMA}, alert_id bigint"


def string_schema(columns) -> str:
    """Build a DDL schema that declares every column as a string."""
    return ", ".join(f"{name} string" for name in columns)


# Schemas of the raw exports, in which ids, dates and amounts are still unparsed strings.
RAW_SCHEMAS = {
    "invoices": f"{string_schema(HEADER_COLUMNS)}, received_at timestamp_ntz",
    "invoice_lines": f"{string_schema(LINE_COLUMNS)}, received_at timestamp_ntz",
    "canonical_line_items": string_schema([ITEM, "item_name", "category"]),
    "csv_uploads": "upload_id bigint, file_name string, file_text string",
    "invoice_corrections": (
        "correction_id bigint, corrected_at timestamp_ntz, voided boolean, "
        + string_schema(HEADER_COLUMNS)
    ),
    "vendor_links": f"link_id bigint, {VENDOR} string, same_as_vendor_id string",
    "subscription_invoices": (
        f"delivery_id bigint, {string_schema(HEADER_COLUMNS)}, received_at timestamp_ntz"
    ),
}
