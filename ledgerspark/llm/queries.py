"""Queries that run each operator on a full corpus table with its production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.decontamination import find_contamination
from ledgerspark.llm.jaccard_join import find_similar_groups
from ledgerspark.llm.language_id import identify_languages, train_identifier
from ledgerspark.llm.language_model import score_documents, train_language_model
from ledgerspark.llm.line_dedup import remove_repeated_lines
from ledgerspark.llm.personal_data import redact_personal_data, train_detector
from ledgerspark.llm.piece_encoding import decode_ids, encode_documents
from ledgerspark.llm.piece_vocabulary import PieceVocabulary
from ledgerspark.llm.span_examples import generate_synthetic_examples
from ledgerspark.llm.substring_dedup import remove_repeated_substrings
from ledgerspark.llm.url_filter import apply_url_rules
from ledgerspark.llm.vector_search import build_index, search_top_k

PIECE_MODEL = "piece_bpe_32k.model"

# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = """
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')"""


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table_name}.parquet")


def load_vocabulary(tokenizer_dir: str | None = None) -> PieceVocabulary:
    """Load the production tokenizer vocabulary. The directory defaults to the `TOKENIZER_DIR` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"name the folder that holds {PIECE_MODEL}, or set TOKENIZER_DIR"
        )
    return PieceVocabulary.load(os.path.join(tokenizer_dir, PIECE_MODEL))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of an earlier line in the corpus."""
    return remove_repeated_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 neighbors by inner product for every 50th embedding, quantizing components to steps of 1/256."""

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(256 * value))

    vectors_df = read_table(spark, folder, "embeddings").select(
        "vec_id", F.transform("embedding", quantize)
    )
    vectors_df = vectors_df.toDF("vec_id", "vector")
    return search_top_k(
        build_index(vectors_df), vectors_df.filter("vec_id % 50 = 0"), k=5
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the matched item and its containment score."""
    return find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return find_similar_groups(read_table(spark, folder, "documents"))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics on duplicate substrings of 400+ bytes, and a digest of the remaining bytes."""
    deduped_df = remove_repeated_substrings(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    num_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return deduped_df.select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability under a language model trained on six of seven folds."""
    documents_df = read_table(spark, folder, "documents")
    is_held_out = _is_held_out(folds=7)
    scores_df = score_documents(
        documents_df, train_language_model(documents_df.filter(~is_held_out))
    )
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    documents_df = read_table(spark, folder, "documents")
    is_held_out = _is_held_out(folds=4)
    predictions_df = identify_languages(
        documents_df.select("doc_id", "text"),
        train_identifier(documents_df.filter(~is_held_out)),
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans flagged as `certain`."""
    documents_df = read_table(spark, folder, "documents").select("doc_id", "text")
    redacted_df = redact_personal_data(
        documents_df, train_detector(generate_synthetic_examples(documents_df))
    )
    certain_spans = F.filter("spans", lambda span: span.certain)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    count_cols = [count_spans(kind) for kind in ("email", "ip", "card", "phone")]
    digest = F.sha2(format_spans(certain_spans), 256)
    return redacted_df.select(
        "doc_id",
        *count_cols,
        digest.alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow or block verdict and the URL rule that matched."""
    rules_df = spark.sql(URL_RULES).toDF("host", "path", "verdict")
    return apply_url_rules(read_table(spark, folder, "pages"), rules_df).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def encoded_documents(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document and check whether its token IDs decode to the original text."""
    vocabulary = load_vocabulary(tokenizer_dir)
    encoded_df = encode_documents(
        read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary
    )
    round_trip = decode_ids("token_ids", vocabulary).eqNullSafe(F.col("text"))
    return encoded_df.select(
        "doc_id", "n_tokens", "token_ids", round_trip.alias("round_trip")
    )


def _is_held_out(folds: int) -> Column:
    """Flag rows in the held-out fold, assigned by the CRC32 of `doc_id`. Rows with a null ID are used for training."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        2
    )
