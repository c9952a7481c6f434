"""Column expressions for deterministic, content-based identifiers."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    md5,
    overlay,
    regexp_replace,
    sha1,
    sha2,
    struct,
    substring,
    to_json,
    translate,
    unhex,
)

# Replaces nulls in the hash input of a generated ID.
NULL_PLACEHOLDER = "nan"


def uuid5(name: Column, namespace: uuid.UUID = uuid.NAMESPACE_DNS) -> Column:
    """Return the version 5 UUID (RFC 4122) of a string, lowercase and hyphenated."""
    digest = sha1(concat(lit(namespace.bytes), name.cast("binary")))
    versioned = regexp_replace(
        digest, "^(.{8})(.{4}).(.{3})(.{4})(.{12}).*", "$1-$2-5$3-$4-$5"
    )
    variant = translate(substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    return overlay(versioned, variant, 20)


def content_id(columns: Sequence[Column]) -> Column:
    """Generate a deterministic UUID from the MD5 hash of the comma-joined column values."""
    strings = [
        coalesce(column.cast("string"), lit(NULL_PLACEHOLDER)) for column in columns
    ]
    return uuid5(md5(concat_ws(",", *strings)))


def fingerprint(*columns: Column | str) -> Column:
    """Hash columns to a 32-byte SHA-256 digest for use as a compact shuffle or state key."""
    return unhex(sha2(to_json(struct(*columns)), 256))
