"""Corpus pipeline that filters, deduplicates, mixes and tokenizes raw documents.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory.
All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.quoting import identifier
from starmart.llm.corpus import WORD_PATTERN, or_empty, read_table
from starmart.llm.jaccard_join import drop_similar_texts
from starmart.llm.jobs import PIECE_MODEL_FILE, SOURCE_WEIGHTS
from starmart.llm.line_dedup import remove_repeated_chunks
from starmart.llm.mixing import mix_sources
from starmart.llm.pieces import PieceModel, encode_documents
from starmart.llm.quality import apply_quality_rules
from starmart.llm.segments import tokenizer_path
from starmart.scratch import stored


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop null, short, repetitive or boilerplate-heavy texts."""
    return _restore_input_schema(
        docs, apply_quality_rules(_select_input_columns(docs)).where("kept")
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated line sequences, dropping a document only if this removes all its words."""
    deduped_df = remove_repeated_chunks(_select_input_columns(docs))
    return _restore_input_schema(
        docs,
        deduped_df.where(
            (F.col("n_lines_removed") == 0) | F.col("text").rlike(WORD_PATTERN)
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster and all unmatched documents."""
    return drop_similar_texts(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each document up to three times and skipping empty ones."""
    return _restore_input_schema(
        docs, mix_sources(_select_input_columns(docs), SOURCE_WEIGHTS).rows()
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece `ids` and flag whether they decode to the same text."""
    model = PieceModel(spark, tokenizer_path(PIECE_MODEL_FILE))
    round_trips = (F.col("decoded") == or_empty("text")).alias("round_trips")
    encoded_df = encode_documents(docs, model, decode=True)
    return encoded_df.select("doc_id", "source", "n_tokens", "ids", round_trips)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mix", mix_to_weights),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _select_input_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, packing non-text columns in a struct to avoid name collisions."""
    passthrough_cols = [
        docs[identifier(name)] for name in docs.columns if name != "text"
    ]
    return docs.select(
        "doc_id", "source", "text", F.struct(*passthrough_cols).alias("others")
    )


def _restore_input_schema(docs: DataFrame, result_df: DataFrame) -> DataFrame:
    """Project `result_df` onto the columns of `docs`, recomputing `n_chars` from the new text."""
    updated_cols = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return result_df.select(
        *(
            updated_cols.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )
