"""Convert raw documents to token IDs: language filter, line dedup, near-duplicate removal, decontamination, encoding.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus folder> <output folder>

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All stages except the last
preserve their input columns. Every stage handles nulls, duplicate rows and empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark import build_session
from ledgerspark.llm.decontamination import drop_contaminated
from ledgerspark.llm.jaccard_join import deduplicate_similar_documents
from ledgerspark.llm.language_id import filter_identified_documents, train_identifier
from ledgerspark.llm.line_dedup import remove_repeated_lines
from ledgerspark.llm.piece_encoding import encode_documents
from ledgerspark.llm.queries import load_vocabulary, read_table
from ledgerspark.llm.staging import stage_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no clear language, using a model trained on the labelled documents."""
    return filter_identified_documents(docs, train_identifier(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines. Recompute `n_chars` for modified documents and drop any that become blank."""
    metadata = F.struct("*").withField("text", F.lit(""))
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", metadata.alias("row"))
    )
    is_unchanged = F.col("n_lines_removed") == 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        char_count = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(char_count)
        )
    # Filter with explode to prevent predicate pushdown, which would re-split the full text once per line.
    filtered_df = deduped_df.withColumn(
        "kept",
        F.explode(F.when(is_unchanged | F.col("text").rlike(r"\S"), F.lit([True]))),
    )
    return filtered_df.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster, and deduplicate identical rows."""
    return deduplicate_similar_documents(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the corpus's `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, replacing `text` with `token_ids` and `n_tokens`. Null text gives null IDs and no tokens."""
    return encode_documents(docs, load_vocabulary()).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's `documents` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
