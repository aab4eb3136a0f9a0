"""Profile IDs and content fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UUID_PATTERN = (
    r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
)

# Number of 100-nanosecond intervals from the UUID epoch (1582-10-15) to the Unix epoch (RFC 4122).
_UUID_EPOCH_OFFSET = 122_192_928_000_000_000


def is_uuid(text: Column | str) -> Column:
    """Check whether `text` is exactly 8-4-4-4-12 hex digits, ignoring case. Return null for null input."""
    return F.rlike(text, F.lit(UUID_PATTERN))


def time_uuid(timestamp: Column | str, sequence: Column | str) -> Column:
    """Build a deterministic version 1 UUID from a timestamp and a 64-bit sequence number.

    The 62 clock sequence and node bits hold `sequence` XORed with a hash of the timestamp, so distinct
    sequence numbers below 2^62 are guaranteed to produce distinct IDs for the same timestamp.
    """
    ticks = F.unix_micros(timestamp) * 10 + _UUID_EPOCH_OFFSET
    clock_and_node = F.xxhash64(timestamp, _extract_bits(sequence, 62, 2)).bitwiseXOR(
        _extract_bits(sequence, 0, 62)
    )
    return F.format_string(
        "%08x-%04x-1%03x-%04x-%012x",
        _extract_bits(ticks, 0, 32),
        _extract_bits(ticks, 32, 16),
        _extract_bits(ticks, 48, 12),
        _extract_bits(clock_and_node, 48, 14) + 0x8000,
        _extract_bits(clock_and_node, 0, 48),
    )


def _extract_bits(value: Column | str, offset: int, num_bits: int) -> Column:
    return F.shiftrightunsigned(value, offset).bitwiseAND((1 << num_bits) - 1)


def fingerprint(columns: Sequence[str]) -> Column:
    """Hash string columns with SHA-256 to compare rows without shuffling them. Null and empty hash differently."""
    return F.unhex(F.sha2(F.to_json(F.array(*columns)), 256))
