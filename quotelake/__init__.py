"""A PySpark lakehouse for periodic market snapshots of digital assets.

Data flows from the market API through ``bronze`` (raw JSON), ``silver`` (typed, cleaned rows) and ``gold``
(a star schema) into the ``warehouse``. ``plans`` chains those stages into the daily job, ``streaming`` provides their
incremental counterparts, and ``dashboards``, ``analytics`` and ``models`` read the results.
"""

__version__ = "0.2.0"
