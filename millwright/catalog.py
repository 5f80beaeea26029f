"""Registry of built-in queries by name. Each takes a SparkSession and a data directory and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from millwright import (
    estimates,
    facts,
    maintenance,
    models,
    plans,
    production,
    quality,
    streaming,
    workforce,
)

PACKAGES = (
    plans,
    facts,
    quality,
    production,
    maintenance,
    workforce,
    estimates,
    models,
    streaming,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
