"""String expressions for null handling, ticket ID extraction and pseudonymization."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two or more uppercase letters, a hyphen and digits. The lookbehind and possessive quantifier prevent rescanning
# and backtracking, giving the same matches as the naive pattern in linear time.
TICKET_PATTERN = r"(?<![A-Z])[A-Z]{2,}+-[0-9]+"

_HMAC_BLOCK_BYTES = 64
_HMAC_INNER_PAD = 0x36
_HMAC_OUTER_PAD = 0x5C


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def fill_null_strings(*column_names: str) -> list[Column]:
    """Return the given columns with nulls replaced by empty strings, preserving their names."""
    return [null_to_empty(name).alias(name) for name in column_names]


def extract_first_ticket_id(text: Column | str) -> Column:
    """Return the first ticket ID in `text`, or '' if there is none."""
    return null_to_empty(F.regexp_extract(text, TICKET_PATTERN, 0))


def extract_ticket_ids(text: Column | str) -> Column:
    """Return the distinct ticket IDs in `text`."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(TICKET_PATTERN), 0))


def pseudonym(text: Column, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA256 of `text` keyed with `secret`; empty strings and nulls are unchanged.

    The padded key appears as a literal in the query plan, so plans and event logs are as sensitive as the secret.
    """
    if not secret:
        raise ValueError("pseudonyms need a non-empty secret")
    key = secret.encode()
    if len(key) > _HMAC_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()

    def compute_digest(pad: int, message: Column) -> Column:
        padded_key = bytes(byte ^ pad for byte in key.ljust(_HMAC_BLOCK_BYTES, b"\0"))
        return F.sha2(F.concat(F.lit(padded_key), message), 256)

    hmac_hex = compute_digest(
        _HMAC_OUTER_PAD, F.unhex(compute_digest(_HMAC_INNER_PAD, text.cast("binary")))
    )
    return F.when(text == "", text).otherwise(hmac_hex)
