"""Entry points that run the streaming jobs on a data folder.

Each streams an input table's files into a new folder in shared scratch space until all available
data is processed, then returns the job's result.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetloom.plans.tables import union_loaded_tables
from fleetloom.runtime import scratch_path, checkpoint_to_scratch
from fleetloom.sources.inputs import read_table, stream_table
from fleetloom.sources.records import payload_bytes
from fleetloom.sources.warehouse import Warehouse
from fleetloom.streaming import fleet, messages, trips
