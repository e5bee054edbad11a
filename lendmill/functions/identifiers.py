"""Id formats used by the lending systems, plus content digests and row checksums."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    isnull,
    length,
    lit,
    lpad,
    overlay,
    sha2,
    unhex,
    when,
    xxhash64,
)

# Ids consist of a prefix and a sequence number of at least nine digits. The call centre and the lending
# systems use different prefixes for the same customer.
SEQUENCE_DIGITS = 9
CLIENT_PREFIX = "client_"
CUSTOMER_PREFIX = "cust_"

# Wide enough to sum 64-bit hashes over any number of rows without overflow.
CHECKSUM_TYPE = "decimal(38, 0)"


def sequence_id(prefix: str, number: Column) -> Column:
    """Format a sequence number as a prefixed id, zero-padded but never truncated. Return null if it is negative."""
    digits = number.cast("string")
    padded = lpad(digits, greatest(length(digits), lit(SEQUENCE_DIGITS)), "0")
    return when(number >= 0, concat(lit(prefix), padded))


def client_to_customer_id(client_id: Column) -> Column:
    """Convert a call centre client id to a customer id, or null if it lacks the client prefix."""
    customer_id = overlay(client_id, lit(CUSTOMER_PREFIX), 1, len(CLIENT_PREFIX))
    return when(client_id.startswith(CLIENT_PREFIX), customer_id)


def content_digest(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest used in place of a payload in shuffles and streaming state."""
    return unhex(sha2(content.cast("binary"), 256))


def row_checksum(columns: Sequence[str]) -> Column:
    """Return a per-row checksum that can be summed into an order-independent checksum of a dataset."""
    # xxhash64 skips nulls, so include null flags to detect a value shifting into an adjacent null column.
    return xxhash64(*columns, *map(isnull, columns)).cast(CHECKSUM_TYPE)
