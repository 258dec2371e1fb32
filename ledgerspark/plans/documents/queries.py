"""Entry points for running the document audits on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.plans.documents import audit
from ledgerspark.sources.books import Books
from ledgerspark.sources.scratch import new_scratch_path


def json_rejects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quarantine and list documents with malformed JSON or invalid elements."""
    return audit.quarantine_failing_documents(
        Books(spark, input_dir), new_scratch_path(spark, "json-rejects")
    ).drop("data_json")


def json_key_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the keys and value types in the stored JSON to detect schema drift."""
    return audit.profile_json_keys(Books(spark, input_dir))
