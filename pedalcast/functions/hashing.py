"""Key-hash sampling that is reproducible whatever the partitioning.

A row's bucket is the unsigned value of the first eight hexadecimal digits of
the MD5 digest of '<seed>:<key>', modulo 10000. A row is kept when its bucket
is below round(fraction * 10000), so the outcome of one row never depends on
other rows, on partitioning or on retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 10000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_bucket(seed: int, key) -> Column:
    """Bucket in [0, 10000) of a key under a seed."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % BUCKETS


def hash_sampled(seed: int, key, fraction) -> Column:
    """True when the key falls in the first ``fraction`` of the buckets.

    ``fraction`` may be a float or a Column (per-stratum fractions).
    """
    if isinstance(fraction, Column):
        threshold = F.round(fraction * BUCKETS).cast("long")
    else:
        threshold = F.lit(int(round(float(fraction) * BUCKETS)))
    return hash_bucket(seed, key) < threshold
