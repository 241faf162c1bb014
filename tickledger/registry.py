"""Registry of built-in queries by name. Each takes a SparkSession and an extract directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickledger.analytics import queries as analytics
from tickledger.ingest import queries as ingest
from tickledger.learning import queries as learning
from tickledger.models import queries as models
from tickledger.plans import queries as plans
from tickledger.quality import queries as quality
from tickledger.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (ingest, streaming, models, plans, quality, analytics, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
