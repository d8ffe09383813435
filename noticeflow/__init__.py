"""noticeflow: Spark jobs that turn collected public procurement notices and
their attachments into clean, queryable notice and document tables.

Layers:

* ``functions`` - native column expressions (dates, lookups, ids, names, URLs).
* ``sources``   - readers and writers for tables, payload files, listings and stores.
* ``operators`` - DataFrame -> DataFrame transformations (normalise, mine, link,
  merge, repair, audit).
* ``plans``     - the end-to-end flows (collect, load staging, promote, link passes).
* ``streaming`` - the incremental, restartable notice load.
* ``jobs``      - one function per named job, ``(spark, data_dir) -> DataFrame``.
"""

from noticeflow.source import STATE_FINANCE, Source

__all__ = ["Source", "STATE_FINANCE"]
