"""Predefined jobs, each applying one corpus operator to a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.byte_bpe import ByteBpe
from starmart.llm.corpus import read_table
from starmart.llm.embedding_dedup import link_near_vectors
from starmart.llm.jaccard_join import link_similar_texts
from starmart.llm.language_model import score_texts, train_model
from starmart.llm.licenses import scan_licenses
from starmart.llm.line_dedup import remove_repeated_chunks
from starmart.llm.mixing import mix_sources, round_robin_weights
from starmart.llm.pieces import PieceModel, encode_documents
from starmart.llm.quality import TEXT_METRICS, apply_quality_rules
from starmart.llm.segments import TokenizerFile, tokenizer_path
from starmart.llm.token_store import write_token_store
from starmart.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    label_by_rules,
    train_url_model,
)
from starmart.scratch import new_scratch_dir
from starmart.sources.storage import Storage

SOURCE_WEIGHTS = round_robin_weights([1, 2, 3])
BYTE_BPE_FILE, END_ID = "byte_bpe_50k.json", 0
PIECE_MODEL_FILE = "piece_bpe_32k.model"
FOLDS = 10
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the words sampled per document, with source weights 1, 2, 3 assigned round-robin."""
    report = mix_sources(
        read_table(spark, corpus_dir, "documents"), SOURCE_WEIGHTS
    ).report()
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity, keeping the first per cluster."""
    return link_near_vectors(read_table(spark, corpus_dir, "embeddings"))


def token_files(
    spark: SparkSession,
    corpus_dir: str,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as compressed token ids and verify each by reading it back."""
    store_dir = store_dir or new_scratch_dir(spark, "tokens")
    Storage(spark).require_apart(store_dir, corpus_dir)
    tokenizer_file = TokenizerFile.read(
        spark, tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    )
    documents = read_table(spark, corpus_dir, "documents")
    store = write_token_store(documents, store_dir, ByteBpe(tokenizer_file, END_ID))
    return store.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def text_likelihood(spark: SparkSession, corpus_dir: str, order: int = 2) -> DataFrame:
    """Score every document with an n-gram model trained on a 90% split of the corpus."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    documents = read_table(spark, corpus_dir, "documents").select(
        "doc_id", "text", is_held_out.alias("held_out")
    )
    model = train_model(
        documents.where("not held_out"), new_scratch_dir(spark, "model"), order
    )
    return score_texts(documents, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def similar_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents at 0.8 Jaccard similarity over 5-word shingles and count their links."""
    return link_similar_texts(read_table(spark, corpus_dir, "documents"))


def piece_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with SentencePiece, and hash the ids and decoded text."""
    model = PieceModel(spark, tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    return encode_documents(
        read_table(spark, corpus_dir, "documents"), model, decode=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that are too short, too repetitive or mostly their source's boilerplate."""
    documents = read_table(spark, corpus_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return apply_quality_rules(documents).select(
        "doc_id",
        *TEXT_METRICS,
        "base_failed",
        "kept",
        "n_lines_removed",
        "n_words_removed",
        "depleted"
    )


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that occur earlier in the corpus."""
    documents = read_table(spark, corpus_dir, "documents")
    return remove_repeated_chunks(documents.select("doc_id", "text"))


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page by URL rules, falling back to a model trained on their labels."""
    pages = read_table(spark, corpus_dir, "pages").select("page_id", "url")
    model = train_url_model(label_by_rules(pages, URL_RULES))
    classified = classify_urls(pages, URL_RULES, model)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_chance"
    )


def license_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Label every document with the licenses that it names or quotes, and score its best match."""

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    exact_spans = F.filter("spans", lambda span: span["exact"])
    return scan_licenses(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(exact_spans).cast("long").alias("n_base"),
        F.array_min(exact_spans["first_word"]).alias("first_word"),
        F.array_max(exact_spans["first_word"]).alias("last_word"),
        format_labels(exact_spans).alias("base_labels"),
        format_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )
