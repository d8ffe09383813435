"""The resume key set: finished work keys, so a rerun skips what is done.

Keys are ``<bid_id>:<url>`` for downloads or a file path for scanned files.
The set is a one-column table; updating it is a union with the new keys and
a ``distinct`` (one shuffle on the key), written as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def update_manifest(manifest: DataFrame, done: DataFrame, ordered: bool = True) -> DataFrame:
    """Set union of the existing keys and the newly finished ones, each once (in key order if ``ordered``).

    Writing the set needs no order; a global sort is only paid when a
    caller shows the keys.
    """
    keys = manifest.select("key").unionByName(done.select("key")).filter(F.col("key").isNotNull()).distinct()
    return keys.orderBy("key") if ordered else keys
