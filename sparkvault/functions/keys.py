"""Hash keys for hubs and links.

A hub key is ``xxhash64`` of the business id cast to BIGINT. For a single 64-bit
input, XXH64 with a fixed seed is a chain of invertible steps (multiplies by odd
constants, rotations, xors with constants, xor-shifts), so it is a bijection on
64-bit integers: distinct ids always get distinct keys, however many there are,
and no collision can merge two entities. A NULL id maps to the seed, 42, which
is the key of exactly one (unlikely) id.

A link key is ``xxhash64`` over the ordered hub keys: the second key is hashed
with the first key's hash as seed. It is order-sensitive and, for a fixed first
key, still a bijection in the second; across first keys it is a 64-bit hash. A
NULL part is replaced by ``NULL_KEY`` first so that ``(x, NULL)`` and
``(NULL, x)`` differ.

Both are single built-in JVM expressions: no UDF, whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key of a NULL business id: xxhash64 skips NULL inputs and returns its seed.
NULL_KEY = 42


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(business_id: Column | str) -> Column:
    """Hub hash key of a BIGINT business id."""
    return F.xxhash64(_col(business_id).cast("long"))


def link_key(*hub_keys: Column | str) -> Column:
    """Link hash key of hub keys, in the given order."""
    parts = [F.coalesce(_col(k).cast("long"), F.lit(NULL_KEY).cast("long")) for k in hub_keys]
    return F.xxhash64(*parts)
