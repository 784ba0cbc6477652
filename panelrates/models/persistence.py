"""Save and load model parameters as JSON on any file system accessible to Spark."""

import json

from pyspark.sql import SparkSession

from panelrates.sources.files import read_bytes, write_bytes


def write_parameters(spark: SparkSession, model_dir: str, parameters: dict) -> None:
    """Write ``model_dir/parameters.json``, which must not already exist. Doubles are serialized losslessly."""
    write_bytes(spark, f"{model_dir}/parameters.json", json.dumps(parameters).encode())


def read_parameters(spark: SparkSession, model_dir: str) -> dict:
    """Read the model parameters saved by ``write_parameters``."""
    return json.loads(read_bytes(spark, f"{model_dir}/parameters.json"))
