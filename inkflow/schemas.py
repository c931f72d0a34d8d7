"""Declared schemas of the landed inputs and the target tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


# A member record as the service returns it.  Leaves are read as JSON text so a
# quoted number or an unexpected type never nulls the whole record; the typed
# view is derived from it (see operators.members).
LAST_LOGIN_TEXT = StructType(_strings("last_login", "created_at", "ip", "application", "user_agent"))
SUBSCRIPTION = StructType(_strings("status", "type"))
MEMBER_RECORD_TEXT = StructType(
    _strings("id", "full_name", "email", "status", "access_rights", "banned", "created_at")
    + [
        StructField("last_login", LAST_LOGIN_TEXT),
        StructField("subscription", SUBSCRIPTION),
        StructField("locale", StringType()),
    ]
)

# Keys of a member record that the user table takes something from.
KNOWN_MEMBER_KEYS = [
    "id", "full_name", "email", "status", "access_rights", "banned", "created_at",
    "last_login", "last_login.last_login", "last_login.created_at", "last_login.ip", "last_login.application",
    "subscription", "subscription.status", "subscription.type",
]

# The page envelope with records kept as raw JSON text, parsed one by one.
PAGE_ENVELOPE = StructType(
    [
        StructField("data", ArrayType(StringType())),
        StructField(
            "meta",
            StructType([StructField("pagination", StructType(_strings("total_pages")))]),
        ),
    ]
)

LAST_LOGIN = StructType(
    [
        StructField("last_login", LongType()),
        StructField("created_at", LongType()),
        StructField("ip", StringType()),
        StructField("application", StringType()),
        StructField("user_agent", StringType()),
    ]
)

# The sixteen columns of the user table and of its staging table.
USER_COLUMNS = [
    "id", "full_name", "email", "status", "last_login", "access_rights", "banned", "ip",
    "application", "created_at", "subscription_status", "subscription_type",
    "last_login_datetime", "created_at_datetime", "toexport", "dataloader",
]
USER = StructType(
    _strings("id", "full_name", "email", "status")
    + [StructField("last_login", LongType())]
    + _strings("access_rights", "banned", "ip", "application")
    + [StructField("created_at", LongType())]
    + _strings("subscription_status", "subscription_type")
    + [
        StructField("last_login_datetime", TimestampType()),
        StructField("created_at_datetime", TimestampType()),
        StructField("toexport", BooleanType()),
        StructField("dataloader", StringType()),
    ]
)

# The CSV snapshot: all text, the flag spelled toExport, plus the extra locale key.
USER_CSV_COLUMNS = [
    "id", "full_name", "email", "status", "last_login", "access_rights", "banned", "ip",
    "application", "created_at", "subscription_status", "subscription_type",
    "last_login_datetime", "created_at_datetime", "toExport", "locale", "dataloader",
]
USER_CSV = StructType(_strings(*USER_CSV_COLUMNS))

DOCUMENT_COLUMNS = [
    "id", "owner_id", "document_name", "created", "updated", "added", "original_filename", "s3_id",
]
DOCUMENT = StructType(
    _strings("id", "owner_id", "document_name")
    + [
        StructField("created", TimestampNTZType()),
        StructField("updated", TimestampNTZType()),
        StructField("added", TimestampType()),
    ]
    + _strings("original_filename", "s3_id")
)

MANIFEST_COLUMNS = [
    "id", "owner_id", "document_name", "created", "updated", "original_filename", "s3_id",
]
MANIFEST = StructType(_strings(*MANIFEST_COLUMNS))
MANIFEST_PARTITIONED = StructType(_strings(*MANIFEST_COLUMNS, "dataloader"))

SEARCH_HIT_COLUMNS = [
    "id", "user_id", "owner", "document_name", "original_filename", "created", "updated",
    "status", "requested_owner", "page", "pos", "fetched_at", "load_date",
]
SEARCH_HITS = StructType(
    _strings("id", "user_id", "owner", "document_name", "original_filename", "created", "updated",
             "status", "requested_owner")
    + [
        StructField("page", IntegerType()),
        StructField("pos", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("load_date", StringType()),
    ]
)
