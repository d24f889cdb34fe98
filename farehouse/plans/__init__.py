"""Predefined jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

The directory contains the input tables. Jobs that only read trips and zones also accept a warehouse directory and
use its stored layers. Jobs that write tables create a new warehouse under the session's checkpoint directory.
Jobs expressible in SQL have a reference query of the same name in `sql/`, and the tests compare the two results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farehouse.plans import audits, dashboards, loads, streams, studies
