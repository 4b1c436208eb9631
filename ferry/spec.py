"""The user-table migration as data: mappings, dropped, trimmed and required columns, keys.

Operators are table-independent; this module names the columns of the one table the
migration moves. A different table is a different ``MigrationSpec``.
"""

from __future__ import annotations

from dataclasses import dataclass

# Column mapping of the raw layer onto the standardized layer, in output order:
# (source name, source type, target name, target type). Every field travels as text.
RAW_TO_STANDARD = (
    ("id", "string", "id", "string"),
    ("username", "string", "user_name", "string"),
    ("email", "string", "Email", "string"),
    ("age", "string", "age", "string"),
    ("city", "string", "city", "string"),
    ("country", "string", "country", "string"),
    ("status", "string", "status", "string"),
    ("phone", "string", "phone", "string"),
    ("created_date", "string", "created_date", "string"),
    ("last_login", "string", "last_login", "string"),
    ("created_at", "string", "created_at", "string"),
    ("last_modified", "string", "last_modified", "string"),
)

# Columns of a delivered raw file, in header order (the source table's columns).
RAW_FILE_COLUMNS = ("id", "username", "email", "age", "city", "country", "created_date",
                    "status", "phone", "last_login", "created_at", "last_modified")

# Columns the standardize job removes after mapping.
STANDARD_DROPPED = ("created_date", "last_login")

# Columns of the standardized layer, in file order.
STANDARD_COLUMNS = ("id", "user_name", "Email", "age", "city", "country", "status", "phone",
                    "created_at", "last_modified")

# Columns the load sends to the target, in target order (the target stamps last_modified).
LOAD_COLUMNS = ("id", "user_name", "Email", "age", "city", "country", "status", "phone", "created_at")

# Attribute columns a change or a merge may update.
UPDATABLE_COLUMNS = ("user_name", "Email", "age", "city", "country", "status", "phone")

# Source columns in table order, with their Spark types.
SOURCE_SCHEMA = (
    ("id", "bigint"), ("username", "string"), ("email", "string"), ("age", "int"),
    ("city", "string"), ("country", "string"), ("created_date", "date"), ("status", "string"),
    ("phone", "string"), ("last_login", "timestamp"), ("created_at", "timestamp"),
    ("last_modified", "timestamp"),
)

# Target columns in table order, with their Spark types.
TARGET_SCHEMA = (
    ("id", "string"), ("user_name", "string"), ("Email", "string"), ("age", "string"),
    ("city", "string"), ("country", "string"), ("status", "string"), ("phone", "string"),
    ("created_at", "timestamp"), ("last_modified", "timestamp"),
)


@dataclass(frozen=True)
class MigrationSpec:
    """Everything the standardize and load steps need to know about one table."""

    mappings: tuple[tuple[str, str, str, str], ...] = RAW_TO_STANDARD
    dropped: tuple[str, ...] = STANDARD_DROPPED
    trimmed: tuple[str, ...] = ("id", "user_name")
    required: tuple[str, ...] = ("id", "user_name")
    key: tuple[str, ...] = ("id",)
    version_column: str = "last_modified"
    reformatted_timestamp: str = "created_at"
    load_columns: tuple[str, ...] = LOAD_COLUMNS


USERS = MigrationSpec()
