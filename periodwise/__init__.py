"""periodwise: keep per-company financial statements current and queryable on Spark.

The library is a set of ``DataFrame -> DataFrame`` jobs:

* ``periodwise.sources``    -- reading the staging tables, CSV snapshots and snapshot stores
* ``periodwise.functions``  -- column expressions (period labels, JSON value text, URLs, HTML helper)
* ``periodwise.operators``  -- the jobs themselves (availability, freshness, documents, pages, fetch log)
* ``periodwise.plans``      -- composite daily jobs (statement build, selective refresh)
* ``periodwise.streaming``  -- the same state kept current from streams
"""

from periodwise.session import get_spark, work_dir

__all__ = ["get_spark", "work_dir"]
