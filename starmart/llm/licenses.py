"""License detection by diagonal voting, using only built-in DataFrame functions.

Every word n-gram in a text is hashed and joined to the template n-grams. Each hit votes for a
diagonal: its position in the text minus its position in the template. A verbatim notice puts all
its votes on one diagonal, and each inserted or deleted word shifts the rest to an adjacent one, so
nearby diagonals are merged into bands. The words that a band spans are then verified against the
template by edit distance.

The corpus is scanned once. Only hits are shuffled, each with the few words that follow it.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.corpus import ascii_lower, or_empty
from starmart.llm.license_templates import BASE_PHRASES, NOTICES, Template
from starmart.operators.frames import join_null_safe, literal_dataframe
from starmart.scratch import stored

LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Sizes are capped because templates are broadcast and verification encodes one character per word.
MAX_TEMPLATE_WORDS = 20_000
MAX_TOTAL_WORDS = 2_000_000
_FIRST_SYMBOL = 0x4E00

_DOCUMENT_KEYS = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class VotingConfig:
    """Parameters for diagonal voting.

    `gram_words` is the n-gram size, and diagonals up to `max_shift` apart are merged. Up to
    `max_gap` words between two hits are compared; any more count as mismatches. A span must reach
    `min_score`, where the score is 1 minus the normalized word-level edit distance.
    """

    gram_words: int = 3
    max_shift: int = 8
    max_gap: int = 12
    min_score: float = 0.8


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = BASE_PHRASES + NOTICES,
    config: VotingConfig = VotingConfig(),
) -> DataFrame:
    """Return each document's `doc_id`, `n_words` and verified license `spans` in text order.

    A span has a zero-based `first_word` and `last_word`, its template's `label` and `exact` flag,
    and a `score`. Every match of an exact template is returned. When other spans overlap, the
    highest-scoring one is kept, with ties broken by longest span and then by label.

    Text is ASCII-lowercased and split on non-alphanumeric ASCII characters. A null or empty `text`
    has no words or spans. Rows are deduplicated by id and text, and null is a valid id. Other
    columns are ignored, and empty input produces empty output.
    """
    template_df = _build_template_table(documents.sparkSession, templates, config)
    widths = sorted(
        {min(len(_tokenize_template(t)), config.gram_words) for t in templates}
    )
    scanned = stored(_find_ngram_hits(documents, template_df, widths, config))
    bands = _bands(scanned.where(F.col("template").isNotNull()), template_df)
    spans = _resolve_overlapping_spans(
        _verify_bands(bands.join(F.broadcast(template_df), "template"))
    )
    span = F.struct("first_word", "last_word", "label", "exact", "score")
    spans_by_doc = spans.groupBy(*_DOCUMENT_KEYS).agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    word_counts = (
        scanned.where("place = 0").select(*_DOCUMENT_KEYS, "n_words").distinct()
    )
    return join_null_safe(word_counts, spans_by_doc, _DOCUMENT_KEYS, "left").select(
        "doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans")
    )


def _tokenize_template(template: Template) -> list[str]:
    return re.findall(LICENSE_WORD_PATTERN, template.text.encode().lower().decode())


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template], config: VotingConfig
) -> DataFrame:
    """Build a lookup table with one row per template.

    Templates shorter than the n-gram size are hashed whole. Diagonals are not merged for templates
    that allow no edits.
    """
    tokenized = [_tokenize_template(template) for template in templates]
    sizes = list(map(len, tokenized))
    if (
        not 0 < sum(sizes) <= MAX_TOTAL_WORDS
        or min(sizes) < 1
        or max(sizes) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates need 1 to {MAX_TEMPLATE_WORDS} words each, and {MAX_TOTAL_WORDS} at most"
        )
    rows = []
    for template_id, (template, words) in enumerate(zip(templates, tokenized)):
        min_score = 1.0 if template.exact else config.min_score
        shift = min(
            config.max_shift, int(len(words) / min_score) - len(words), len(words) - 1
        )
        width = min(len(words), config.gram_words)
        rows.append(
            (
                template_id,
                template.label,
                template.exact,
                words,
                width,
                shift,
                min_score,
            )
        )
    return literal_dataframe(
        spark,
        rows,
        template="int",
        label="string",
        exact="boolean",
        wording="array<string>",
        width="int",
        shift="int",
        min_score="double",
    )


def _ngram_hash(words_col: str, position_col: str, widths: Sequence[int]) -> Column:
    """Hash each row's n-gram of `width` words starting at `position_col`."""

    def hash_for_width(width: int) -> Column:
        ngram = (
            F.get(words_col, F.col(position_col) + offset) for offset in range(width)
        )
        return F.when(F.col("width") == width, F.xxhash64(F.lit(width), *ngram))

    return F.coalesce(*map(hash_for_width, widths))


def _ngram_start_positions(words_col: str) -> Column:
    """Explode the n-gram start positions, always including 0 so short texts are not dropped."""
    return F.explode(
        F.sequence(F.lit(0), F.greatest(F.size(words_col) - F.col("width"), F.lit(0)))
    )


def _find_ngram_hits(
    documents: DataFrame,
    template_df: DataFrame,
    widths: Sequence[int],
    config: VotingConfig,
) -> DataFrame:
    """Return the n-gram hits, keeping a row at position 0 for every document, matched or not.

    Whole-stage codegen fuses this into one loop, in which a text's exploded rows share its word
    array.
    """
    template_ngrams = template_df.withColumn(
        "offset", _ngram_start_positions("wording")
    ).select(
        "template", "offset", _ngram_hash("wording", "offset", widths).alias("hash")
    )
    words = F.regexp_extract_all(
        ascii_lower(or_empty("text")), F.lit(LICENSE_WORD_PATTERN), 0
    )
    context_words = F.slice(
        "words", F.col("place") + 1, F.col("width") + config.max_gap
    )
    return (
        documents.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), words.alias("words")
        )
        .withColumn("width", F.explode(F.lit(list(widths))))
        .withColumn("place", _ngram_start_positions("words"))
        .withColumn("hash", _ngram_hash("words", "place", widths))
        .join(F.broadcast(template_ngrams), "hash", "left")
        .where("template is not null or place = 0")
        .select(
            *_DOCUMENT_KEYS,
            F.size("words").cast("long").alias("n_words"),
            "template",
            "place",
            F.expr("place - offset").alias("diagonal"),
            F.when(F.col("template").isNotNull(), context_words).alias("following"),
        )
    )


def _bands(hits: DataFrame, template_df: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands and collect each band's hits in text order."""
    votes = hits.groupBy(*_DOCUMENT_KEYS, "template", "diagonal").agg(
        F.collect_set(F.struct("place", "following")).alias("hits")
    )
    diagonal_window = Window.partitionBy(*_DOCUMENT_KEYS, "template").orderBy(
        "diagonal"
    )
    is_band_start = F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > F.col(
        "shift"
    )
    return (
        votes.join(F.broadcast(template_df.select("template", "shift")), "template")
        .withColumn("band", F.count_if(is_band_start).over(diagonal_window))
        .groupBy(*_DOCUMENT_KEYS, "template", "band")
        .agg(F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits"))
    )


def _verify_bands(bands: DataFrame) -> DataFrame:
    """Reconstruct each band's words from its hits and filter by edit distance to the template."""
    hits, width = F.col("hits"), F.col("width")

    def slice_to_next_hit(hit: Column, index: Column) -> Column:
        gap = F.get(hits, index + 1)["place"] - hit["place"]
        return F.slice(hit["following"], 1, F.coalesce(gap, width))

    def encode_as_chars(words: Column | str) -> Column:
        hex_codes = F.transform(
            words, lambda word: F.hex(F.array_position("wording", word) + _FIRST_SYMBOL)
        )
        return F.decode(F.unhex(F.array_join(hex_codes, "")), "UTF-16BE")

    spans = bands.withColumns(
        {
            "first_word": hits[0]["place"].cast("long"),
            "last_word": (F.element_at(hits, -1)["place"] + width - 1).cast("long"),
            "found": F.flatten(F.transform(hits, slice_to_next_hit)),
        }
    )
    span_length = F.expr("last_word - first_word + 1")
    n_compared = F.greatest(F.size("found"), F.size("wording"))
    n_matched = n_compared - F.levenshtein(
        encode_as_chars("found"), encode_as_chars("wording")
    )
    scored = spans.withColumn(
        "score", n_matched / F.greatest(span_length, F.size("wording"))
    )
    return scored.where("score >= min_score")


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep the best of overlapping fuzzy matches, since related licenses have similar notices."""
    position_window = Window.partitionBy(*_DOCUMENT_KEYS, "exact").orderBy(
        "first_word", "template", "band"
    )
    prev_max_end = F.max("last_word").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_window = Window.partitionBy(*_DOCUMENT_KEYS, "exact", "overlap").orderBy(
        F.desc("score"), F.expr("first_word - last_word"), "label", "first_word"
    )
    return (
        spans.withColumn(
            "overlap",
            F.count_if(F.col("first_word") > prev_max_end).over(position_window),
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .where("exact or rank = 1")
    )
