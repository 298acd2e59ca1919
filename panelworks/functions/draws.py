"""Deterministic random values derived from a seed and a row key, so task retries reproduce them."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, get, lit, shiftrightunsigned, size, xxhash64

_MANTISSA_BITS = 53


def uniform_random(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform random number in [0, 1). Different salts give independent values."""
    bits = shiftrightunsigned(
        xxhash64(lit(seed), lit(salt), *key_cols), 64 - _MANTISSA_BITS
    )
    return bits / float(2**_MANTISSA_BITS)


def choice(
    options: Column | str, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Select one element of an array uniformly at random."""
    return get(
        options,
        floor(uniform_random(seed, salt, *key_cols) * size(options)).cast("int"),
    )
