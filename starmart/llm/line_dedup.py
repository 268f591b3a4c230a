"""Line-level corpus deduplication using overlapping content-defined chunks.

A chunk starts at every non-blank line and depends only on nearby lines. A duplicate passage is
therefore fully covered by duplicate chunks, regardless of its position. Chunks are first matched
by hash, which shuffles no text. Only those with a duplicate hash are then compared byte by byte,
so a hash collision never causes lines to be removed. The corpus is shuffled once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import (
    WORD_PATTERN,
    join_annotations,
    let,
    pack_columns,
    unpack_columns,
    remove_lines,
)
from starmart.operators.frames import join_null_safe
from starmart.scratch import stored

_DOCUMENT_KEYS = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class ChunkingConfig:
    """Defines a chunk as `min_lines` consecutive non-blank lines, plus any blank lines between."""

    min_lines: int = 2

    def __post_init__(self):
        if self.min_lines < 1:
            raise ValueError("chunks must have at least one line")


def remove_repeated_chunks(
    documents: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Keep only the first occurrence of each chunk, ordered by `doc_id` and position in `text`.

    A line is removed if it belongs to a chunk that duplicates an earlier one without overlapping
    it. Every row is returned with its deduplicated text, `n_lines_removed` and `n_chunks_removed`
    (overlapping or adjacent chunks count as one); these overwrite columns of the same name.

    A text with all lines removed becomes empty. Null, empty and single-line texts are unchanged.
    Rows with the same id and text count as one document and get the same result. Null ids sort
    first, and texts that share an id are ordered by hash. Blank lines are kept or removed along
    with the preceding line.
    """
    keyed_docs = pack_columns(
        documents, doc_id=F.col("doc_id"), text_hash=F.xxhash64("text")
    )
    candidates = _find_duplicate_candidates(
        keyed_docs.select(*_DOCUMENT_KEYS, "row.text"), config
    )
    first_occurrences = _find_first_occurrences(keyed_docs, candidates, config)
    duplicates = join_null_safe(
        candidates, first_occurrences, [*_DOCUMENT_KEYS, "start"], "left_anti"
    )
    line_numbers = F.sequence(
        "start", F.col("start") + F.col("size") + F.col("blanks") - 1
    )
    lines_to_remove = duplicates.groupBy(*_DOCUMENT_KEYS).agg(
        F.array_distinct(F.flatten(F.collect_list(line_numbers))).alias("numbers")
    )
    run_starts = F.array_except(
        "numbers", F.transform("numbers", lambda line_no: line_no + 1)
    )
    return unpack_columns(
        join_annotations(keyed_docs, lines_to_remove, _DOCUMENT_KEYS, "left"),
        text=remove_lines(_text_without_column_pruning(), F.col("numbers")),
        n_chunks_removed=F.coalesce(F.array_size(run_starts), F.lit(0)).cast("long"),
        n_lines_removed=F.coalesce(F.array_size("numbers"), F.lit(0)).cast("long"),
    )


def line_chunks(lines: Column, config: ChunkingConfig) -> Column:
    """Split lines into chunks with a zero-based `start`, `size` in lines and trailing `blanks`."""

    def build_chunks(nonblank_indices: Column) -> Column:
        def build_chunk(start: Column, index: Column) -> Column:
            end = F.get(nonblank_indices, index + config.min_lines - 1) + 1
            next_nonblank = F.coalesce(
                F.get(nonblank_indices, index + config.min_lines), F.size(lines)
            )
            return F.struct(
                start.alias("start"),
                (end - start).alias("size"),
                (next_nonblank - end).alias("blanks"),
            )

        return F.filter(
            F.transform(nonblank_indices, build_chunk),
            lambda chunk: chunk["size"].isNotNull(),
        )

    line_indices = F.transform(
        lines, lambda line, index: F.when(line.rlike(WORD_PATTERN), index)
    )
    return let(F.array_compact(line_indices), build_chunks)


def _text_without_column_pruning() -> Column:
    """Read `row.text` without column pruning, so comparison and removal reuse the same shuffle."""
    return let(F.col("row"), lambda row: row["text"])


def _chunk_hash(lines: Column) -> Column:
    return F.xxhash64(lines)


def _slice_chunk_lines(lines: Column, chunk: Column) -> Column:
    return F.slice(lines, chunk["start"] + 1, chunk["size"])


def _find_duplicate_candidates(texts: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return the positions of chunks whose hash occurs more than once."""

    def hash_chunks(lines: Column) -> Column:
        return F.transform(
            line_chunks(lines, config),
            lambda chunk: chunk.withField(
                "hash", _chunk_hash(_slice_chunk_lines(lines, chunk))
            ),
        )

    chunks = stored(
        texts.select(*_DOCUMENT_KEYS, F.inline(let(F.split("text", "\n"), hash_chunks)))
    )
    duplicate_hashes = stored(
        chunks.groupBy("hash").count().where("count > 1").select("hash")
    )
    return stored(
        chunks.join(duplicate_hashes, "hash", "left_semi").drop("hash").distinct()
    )


def _find_first_occurrences(
    keyed_docs: DataFrame, candidates: DataFrame, config: ChunkingConfig
) -> DataFrame:
    """Locate each distinct chunk's first occurrence, along with any duplicates that overlap it.

    Duplicates are combined map-side before the shuffle.
    """
    candidates_by_doc = stored(
        candidates.groupBy(*_DOCUMENT_KEYS).agg(
            F.collect_list(F.struct("start", "size")).alias("chunks")
        )
    )

    def extract_chunks(lines: Column) -> Column:
        def add_content(chunk: Column) -> Column:
            content = F.array_join(_slice_chunk_lines(lines, chunk), "\n")
            return chunk.withField("content", content.cast("binary"))

        return F.transform(F.sort_array("chunks"), add_content)

    def add_overlaps(chunks: Column) -> Column:
        def collect_overlap_starts(chunk: Column, index: Column) -> Column:
            def is_overlapping_copy(other: Column) -> Column:
                overlaps = other["start"] < chunk["start"] + chunk["size"]
                return overlaps & (other["content"] == chunk["content"])

            copies = F.filter(
                F.slice(chunks, index + 1, config.min_lines), is_overlapping_copy
            )
            return F.struct(
                chunk["content"].alias("content"), copies["start"].alias("starts")
            )

        return F.transform(chunks, collect_overlap_starts)

    chunks = let(
        let(F.split(_text_without_column_pruning(), "\n"), extract_chunks), add_overlaps
    )
    return (
        join_annotations(keyed_docs, candidates_by_doc, _DOCUMENT_KEYS, "inner")
        .select(*_DOCUMENT_KEYS, F.inline(chunks))
        .groupBy("content")
        .agg(F.min(F.struct(*_DOCUMENT_KEYS, "starts")).alias("first"))
        .select("first.*")
        .select(*_DOCUMENT_KEYS, F.explode("starts").alias("start"))
    )
