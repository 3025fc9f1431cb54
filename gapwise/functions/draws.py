"""Deterministic, hash-based random values.

Each value is a hash of a seed, a salt and a row key. Unlike ``rand(seed)`` it does not depend on
row order, partitioning or task retries.
"""

from gapwise.functions.sql import text

DEFAULT_SEED = 42


def seeded_hash(seed: int | str, salt: str, *keys: str) -> str:
    """Return SQL for a uniform 64-bit hash. ``seed`` is an integer or a SQL expression.

    The hash is injective in a trailing integer key, so rows that differ only there never collide.
    """
    return f"xxhash64(bigint({seed}), {text(salt)}, {', '.join(keys)})"


def to_unit_interval(hash_expr: str) -> str:
    """Return SQL that maps a 64-bit hash to [0, 1), preserving order."""
    return f"(shiftright({hash_expr}, 11) / {2**53}D + 0.5D)"


def uniform(seed: int | str, salt: str, *keys: str) -> str:
    """Return SQL for a deterministic uniform value in [0, 1)."""
    return to_unit_interval(seeded_hash(seed, salt, *keys))
