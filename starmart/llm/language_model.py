"""Text scoring with an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Tokens are the ASCII-lowercased words of a text, followed by one EOS token. BOS tokens pad the
context of the first words. Spark counts the highest-order n-grams and derives each lower order
from the one above with one shuffle. No n-grams are pruned. The counts are stored as sorted arrays
of 64-bit hashes, which scoring tasks memory-map instead of loading.
"""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.errors import LocationError
from starmart.llm.corpus import pack_columns, unpack_columns
from starmart.llm.hash_tables import HashTable, Tally, is_mounted
from starmart.llm.words import combine_hashes, hash_words, mix64
from starmart.llm.workers import (
    sizes_to_offsets,
    concat_ranges,
    ship_package,
    make_text_udf,
    text_slices,
)
from starmart.sources.storage import Storage

MANIFEST = "model.json"
# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_BEGIN, _END = mix64(np.array([1, 2], np.uint64))
# Use larger slices than usual, so more n-grams repeat within a slice and are processed only once.
_COUNTING_BYTES, _SCORING_BYTES = 8 << 20, 4 << 20
# Each shuffled row is either a serialized block of an order-n table or a written shard's metadata.
_GRAMS = "grams"
_CONTEXTS = "contexts"
_REPORT = "report"
_MESSAGE_SCHEMA = "kind string, n long, shard long, content binary"
_SCORE_FIELDS = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}


@dataclass(frozen=True)
class NgramLevel:
    """Counts and discounts for one n-gram order.

    `grams` holds each n-gram's Kneser-Ney count and raw count. `contexts` holds the sum of the
    Kneser-Ney counts per context, and the number of its n-grams with a count of 1, 2 and 3+.
    `overall` holds the same four statistics for the whole level.
    """

    grams: HashTable
    contexts: HashTable
    overall: np.ndarray
    discounts: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A saved n-gram model, with one level per order starting from unigrams."""

    folder: str
    levels: Sequence[NgramLevel]
    train_tokens: int

    @property
    def vocabulary_size(self) -> int:
        return int(self.levels[0].overall[1:].sum())


def train_model(
    documents: DataFrame, model_dir: str, order: int = 2, shard_bytes: int = 12 << 20
) -> LanguageModel:
    """Train an n-gram model of the given `order` on the `text` column and save it to `model_dir`.

    There is one shard per `shard_bytes` of text, which bounds task memory. The manifest is written
    last and lists only files from successful tasks, so retries and interruptions are safe. Null
    text is treated as empty, duplicate rows are all counted, and other columns are ignored. Empty
    input produces a model with an empty vocabulary.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = documents.sparkSession
    storage = Storage(documents.sparkSession)
    if storage.exists(f"{model_dir}/{MANIFEST}"):
        raise LocationError(f"{model_dir} already holds a model")
    ship_package(spark)
    counts_dir = storage.new_folder(storage.resolve(model_dir), "counts")
    storage.make_folder(counts_dir)
    texts = documents.select("text")
    shards = math.ceil(
        (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / shard_bytes
    )

    def reduce_shard(messages: pa.Table) -> pa.Table:
        return _reduce_and_write_shard(messages, counts_dir, shards)

    messages = texts.mapInArrow(
        partial(_count_ngrams, order=order, shards=shards), _MESSAGE_SCHEMA
    )
    for _ in range(order):
        messages = messages.groupBy("kind", "n", "shard").applyInArrow(
            reduce_shard, _MESSAGE_SCHEMA
        )
    # Only metadata rows remain at this point, one per written shard.
    reports = [json.loads(row.content) for row in messages.collect()]
    manifest = {
        "order": order,
        "shards": shards,
        "folder": counts_dir.rpartition("/")[2],
    }
    storage.write_json(f"{model_dir}/{MANIFEST}", manifest | {"files": reports})
    return load_model(spark, model_dir)


def load_model(spark: SparkSession, model_dir: str) -> LanguageModel:
    """Load a saved model lazily, reading only its manifest."""
    storage = Storage(spark)
    manifest = storage.read_json(f"{model_dir}/{MANIFEST}")
    if manifest is None:
        raise LocationError(f"{model_dir} holds no finished model")
    counts_dir = f"{storage.resolve(model_dir)}/{manifest['folder']}"

    def list_files(kind: str, n: int) -> list[dict]:
        return [
            file for file in manifest["files"] if (file["kind"], file["n"]) == (kind, n)
        ]

    def open_table(kind: str, n: int, n_counts: int) -> HashTable:
        names = {file["shard"]: file["name"] for file in list_files(kind, n)}
        return HashTable(
            counts_dir, [names.get(i) for i in range(manifest["shards"])], n_counts
        )

    def sum_statistic(n: int, statistic: str) -> np.ndarray:
        return sum(
            (np.array(file[statistic]) for file in list_files(_GRAMS, n)), np.zeros(4)
        )

    levels = [
        NgramLevel(
            open_table(_GRAMS, n, 2),
            open_table(_CONTEXTS, n, 4),
            sum_statistic(n, "overall"),
            _estimate_discounts(sum_statistic(n, "counts_of_counts")),
        )
        for n in range(1, manifest["order"] + 1)
    ]
    return LanguageModel(
        counts_dir, levels, sum(file["occurrences"] for file in list_files(_GRAMS, 1))
    )


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add likelihood scores for each row's `text`, without a shuffle.

    `score` is the model's log10 probability of the text and `perplexity` is the per-token
    perplexity. `base_score` is the log10 probability under a smoothed unigram baseline. `n_tokens`
    includes the EOS token and `n_known` counts the tokens seen in training; out-of-vocabulary
    tokens map to a single unknown token. Null text is treated as empty. Rows are scored
    independently, including duplicates, and the results overwrite columns of the same name.
    """
    spark = documents.sparkSession
    if not is_mounted(model.folder):
        spark.sparkContext.addFile(model.folder, recursive=True)
    return_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _SCORE_FIELDS.items()
    )
    score_udf = make_text_udf(
        spark, partial(_score_batch, model), return_schema, _SCORING_BYTES
    )
    results = {name: F.col("scores")[name] for name in _SCORE_FIELDS}
    perplexity = F.pow(10.0, -results["score"] / results["n_tokens"])
    return unpack_columns(
        pack_columns(documents, scores=score_udf("text")),
        **results,
        perplexity=perplexity,
    )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an n-gram matrix (one column per token, context first) and per-text token counts."""
    words = hash_words(texts, lower=True)
    offsets = sizes_to_offsets(words.counts + order)
    tokens = np.full(offsets[-1], _BEGIN)
    tokens[concat_ranges(offsets[:-1] + order - 1, words.counts)] = words.hashes
    tokens[offsets[1:] - 1] = _END
    starts = concat_ranges(offsets[:-1], words.counts + 1)
    return (
        np.stack([tokens[shift:][starts] for shift in range(order)]),
        words.counts + 1,
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch["text"], _COUNTING_BYTES):
            ngrams = np.hstack(
                [_extract_ngrams(part, order)[0] for part in text_slices(texts)]
            )
            ngram_counts = Tally(ngrams, np.ones((1, ngrams.shape[1]), np.uint8))
            yield _build_message_batch(_GRAMS, order, ngram_counts.blocks(shards))


def _reduce_and_write_shard(
    messages: pa.Table, counts_dir: str, shards: int
) -> pa.Table:
    """Aggregate and write a shard, emitting its metadata and any context and lower-order counts."""
    kind, n, shard = (messages[name][0].as_py() for name in ("kind", "n", "shard"))
    if kind == _REPORT:
        return messages
    merged = Tally.of_blocks(messages["content"].to_pylist())
    report = {
        "kind": kind,
        "n": n,
        "shard": shard,
        "name": merged.store(counts_dir, f"{kind}-{n}"),
    }
    output_batches = []
    if kind == _GRAMS:
        # At the highest order, the Kneser-Ney count is the raw count, so one row serves as both.
        count = merged.counts[0]
        occurrences = merged.counts[-1]
        count_stats = np.stack([count, count == 1, count == 2, count > 2])
        report["overall"] = count_stats.sum(axis=1).tolist()
        report["occurrences"] = int(occurrences.sum())
        report["counts_of_counts"] = [int((count == k).sum()) for k in (1, 2, 3, 4)]
        if n > 1:
            contexts = Tally(combine_hashes(merged.words[:-1])[None], count_stats)
            lower_order = Tally(
                merged.words[1:], np.stack([np.ones_like(count), occurrences])
            )
            output_batches.append(
                _build_message_batch(_CONTEXTS, n, contexts.blocks(shards))
            )
            output_batches.append(
                _build_message_batch(_GRAMS, n - 1, lower_order.blocks(shards))
            )
    output_batches.append(
        _build_message_batch(_REPORT, n, [(shard, json.dumps(report).encode())])
    )
    return pa.Table.from_batches(output_batches)


def _build_message_batch(
    kind: str, n: int, blocks: Iterable[tuple[int, bytes]]
) -> pa.RecordBatch:
    rows = [
        {"kind": kind, "n": n, "shard": shard, "content": block}
        for shard, block in blocks
    ]
    return pa.RecordBatch.from_pylist(rows)


def _estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the counts of counts 1 to 4."""
    if counts_of_counts.all():
        n1, n2 = counts_of_counts[:2]
        counts = np.arange(1, 4)
        ratios = counts_of_counts[1:] / counts_of_counts[:-1]
        estimates = counts - (counts + 1) * n1 / (n1 + 2 * n2) * ratios
        if (estimates > 0).all():
            return np.array([0, *estimates])
    return np.array([0, *FALLBACK_DISCOUNTS])


def _score_batch(model: LanguageModel, texts: pa.Array) -> pa.Array:
    ngrams, n_tokens = _extract_ngrams(texts, len(model.levels))
    vocab_size_with_unk = model.vocabulary_size + 1
    probs = np.full(ngrams.shape[1], 1 / vocab_size_with_unk)
    for n, level in enumerate(model.levels, start=1):
        count, occurrences = level.grams.look_up(combine_hashes(ngrams[-n:]))
        if n == 1:
            unigram_counts = occurrences
            context = level.overall[:, None]
        else:
            context = level.contexts.look_up(combine_hashes(ngrams[-n:-1]))
        discounted = count - level.discounts[np.minimum(count, 3).astype(np.intp)]
        backoff_mass = level.discounts[1:] @ context[1:]
        np.divide(
            discounted + backoff_mass * probs,
            context[0],
            out=probs,
            where=context[0] > 0,
        )
    baseline = (unigram_counts + BASE_SMOOTHING) / (
        model.train_tokens + BASE_SMOOTHING * vocab_size_with_unk
    )
    per_token = (
        (unigram_counts > 0).astype(np.int64),
        np.log10(baseline),
        np.log10(probs),
    )
    sums = (
        np.add.reduceat(values, sizes_to_offsets(n_tokens)[:-1]) for values in per_token
    )
    return pa.StructArray.from_arrays([n_tokens, *sums], list(_SCORE_FIELDS))
