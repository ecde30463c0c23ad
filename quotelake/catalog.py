"""Registry of the named reports and jobs that run on a dataset directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotelake.analytics import queries as analytics
from quotelake.bronze import queries as bronze
from quotelake.bronze import steps as bronze_steps
from quotelake.dashboards import queries as dashboards
from quotelake.gold import queries as gold
from quotelake.gold import steps as gold_steps
from quotelake.models import queries as models
from quotelake.plans import queries as plans
from quotelake.silver import queries as silver
from quotelake.silver import steps as silver_steps
from quotelake.streaming import queries as streaming
from quotelake.warehouse import queries as warehouse
from quotelake.warehouse import steps as warehouse_steps

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    bronze,
    bronze_steps,
    silver,
    silver_steps,
    gold,
    gold_steps,
    warehouse,
    warehouse_steps,
    plans,
    streaming,
    dashboards,
    analytics,
    models,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
