"""Near duplicates among vectors, by sorted projection passes (Charikar, 2002).

1. Equal vectors are merged into one that stands for all its copies.
2. Each pass orders the vectors by the signs of 63 random projections, read as one word, and
   compares each with the next `window` in that order. Verified pairs of all passes are united.
3. The vectors that share a prefix of that word are a bucket. Where one outgrows the window, its
   pairs are compared in bounded tiles, except within its largest component. So a pair that shares
   a bucket in any pass is connected, and recall does not depend on how densely the vectors lie.
4. A window cannot see all of a group that is larger than itself, so links are then counted exactly
   within each component. Vectors within half the threshold angle of its centre are all linked to
   each other, and are only counted. The others are compared with the rest in bounded tiles.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import let
from starmart.llm.links import (
    LINK_REPORT_SCHEMA,
    assign_components,
    find_connected_components,
    summarize_links,
)
from starmart.llm.workers import ship_package
from starmart.operators.windows import add_row_numbers
from starmart.scratch import materialize, stored

_KEY_BITS = 63
# Keeps rounding from letting a vector into a core that it just misses.
_CORE_MARGIN = 1e-9


@dataclass(frozen=True)
class ProjectionSearch:
    """Link vectors at a cosine of `threshold` or more; find such a pair with chance `recall`."""

    threshold: float = 0.95
    recall: float = 0.999
    window: int = 512
    tile_vectors: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("the threshold and the recall must lie between 0 and 1")

    def prefix_bits(self, n_vectors: int) -> int:
        """The length of a prefix whose average bucket fills half a window at most."""
        return (
            0
            if n_vectors <= self.window
            else 1 + math.ceil(math.log2(n_vectors / self.window))
        )

    def passes(self, n_vectors: int) -> int:
        """Enough passes for a pair at the threshold to share a bucket in one of them."""
        if n_vectors <= self.window:
            return 1
        same_sign = 1 - math.acos(self.threshold) / math.pi
        per_pass = same_sign ** self.prefix_bits(n_vectors)
        return math.ceil(math.log1p(-self.recall) / math.log1p(-per_pass))


def link_near_vectors(
    vectors: DataFrame, search: ProjectionSearch = ProjectionSearch()
) -> DataFrame:
    """One row per `vec_id`: `n_links`, `component_id` and whether it is `kept`, as the least there.

    Cosines of `embedding` are taken in double precision, and no pair below the threshold is linked.
    A vector that is null, empty or zero, or has a null or non-finite component, links with nothing,
    as does one without an id. Vectors of unequal length never link. Rows that share an id are one
    vector, the least usable one among them. Other columns are ignored, and no rows give no rows.
    """
    ship_package(vectors.sparkSession)
    usable = F.when(
        F.col("vec_id").isNotNull() & _is_valid_vector("embedding"), F.col("embedding")
    )
    rows = materialize(
        vectors.groupBy(F.col("vec_id").cast("long").alias("id")).agg(
            F.min(usable).alias("vector")
        )
    )
    distinct = materialize(
        rows.where(F.col("vector").isNotNull())
        .groupBy("vector")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    )
    keyed = _compute_sort_keys(distinct, search)
    classes = materialize(
        find_connected_components(_find_window_links(keyed, distinct, search))
    )
    classes = _merge_oversized_buckets(classes, keyed, distinct, search)
    counts = _count_links(materialize(distinct.join(classes, "node")), search)
    result = assign_components(
        rows.join(distinct, "vector", "left").drop("vector"), classes, counts
    )
    return result.withColumnsRenamed({"id": "vec_id", "class_id": "component_id"})


def _is_valid_vector(vector: str) -> Column:
    # NaN sorts above infinity, so one comparison refuses both.
    finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return finite & F.exists(vector, lambda value: value != 0)


def _compute_sort_keys(distinct: DataFrame, search: ProjectionSearch) -> DataFrame:
    """Each vector's `length`, and for each `pass` its `key` and that key's `prefix`."""
    n_vectors = distinct.count()
    passes = search.passes(n_vectors)

    def sort_keys(vectors: pa.Array) -> pa.Array:
        keys = np.zeros((len(vectors), passes), np.int64)
        for places, units in _normalize_by_dimension(vectors):
            for no in range(passes):
                planes = np.random.default_rng([search.seed, no])
                signs = units @ planes.standard_normal((units.shape[1], _KEY_BITS)) > 0
                keys[places, no] = signs @ (1 << np.arange(_KEY_BITS))
        return pa.ListArray.from_arrays(np.arange(len(keys) + 1) * passes, keys.ravel())

    keys = F.posexplode(F.arrow_udf(sort_keys, "array<long>")("vector")).alias(
        "pass", "key"
    )
    keyed = materialize(distinct.select("node", F.size("vector").alias("length"), keys))
    prefix = F.shiftright("key", _KEY_BITS - search.prefix_bits(n_vectors))
    return keyed.withColumn("prefix", prefix)


def _find_window_links(
    keyed: DataFrame, distinct: DataFrame, search: ProjectionSearch
) -> DataFrame:
    """Sort the keys of all passes at once, then fetch vectors for overlapping stretches of them."""

    def compare(rows: pa.Table) -> pa.Table:
        return _compare_neighbours(rows.sort_by("place"), search)

    place, stretch = F.col("place"), 8 * search.window
    stretches = F.sequence(
        F.floor(F.greatest(place - search.window, F.lit(0)) / stretch),
        F.floor(place / stretch),
    )
    return (
        add_row_numbers(keyed, ["pass", "length", "key", "node"], "place", start=0)
        .select("node", "pass", "place", F.explode(stretches).alias("stretch"))
        .join(distinct, "node")
        .groupBy("pass", "stretch")
        .applyInArrow(compare, LINK_REPORT_SCHEMA)
    )


def _compare_neighbours(rows: pa.Table, search: ProjectionSearch) -> pa.Table:
    pairs = []
    for places, units in _normalize_by_dimension(rows["vector"].combine_chunks()):
        for start in range(0, len(units), search.window):
            ahead = units[start : start + 2 * search.window]
            left, right = np.nonzero(
                ahead[: search.window] @ ahead.T >= search.threshold
            )
            in_window = (left < right) & (right <= left + search.window)
            pairs.append(places[start + np.stack([left[in_window], right[in_window]])])
    return summarize_links(
        rows["node"].to_numpy(), rows["copies"].to_numpy(), *np.hstack(pairs)
    )


def _merge_oversized_buckets(
    classes: DataFrame, keyed: DataFrame, distinct: DataFrame, search: ProjectionSearch
) -> DataFrame:
    """Extend and unite components by the links in buckets that are too large for a window."""
    bucketed = keyed.select(
        "node", F.struct("pass", "length", "prefix").alias("bucket")
    )
    crowded = stored(
        bucketed.groupBy("bucket").count().where(F.col("count") > search.window + 1)
    )
    if crowded.isEmpty():
        return classes
    members = stored(
        bucketed.join(crowded, "bucket", "left_semi")
        .join(classes, "node", "left")
        .withColumn("class_id", F.coalesce("class_id", "node"))
    )
    largest = stored(
        members.groupBy("bucket", "class_id")
        .count()
        .groupBy("bucket")
        .agg(F.max(F.struct("count", "class_id"))["class_id"].alias("core_id"))
    )
    in_core = (F.col("class_id") == F.col("core_id")).alias("in_core")
    placed = stored(members.join(largest, "bucket").select("bucket", "node", in_core))
    shaped = _with_block_counts(placed, "bucket", search).join(distinct, "node")
    found = _find_non_core_links(shaped, "bucket", search).select("node", "other")
    known = classes.select("node", F.col("class_id").alias("other"))
    return materialize(find_connected_components(found.unionByName(known)))


def _count_links(members: DataFrame, search: ProjectionSearch) -> DataFrame:
    """Rows of `node` and `n_links` that add up to each vector's links within its component."""
    placed = materialize(_with_core_flag(members, search.threshold))
    core_copies = F.sum(F.when(F.col("in_core"), F.col("copies"))).alias("core_copies")
    shaped = _with_block_counts(placed, "class_id", search, core_copies)
    within_core = shaped.where("in_core").selectExpr(
        "node", "core_copies - copies as n_links"
    )
    return within_core.unionByName(
        _find_non_core_links(shaped, "class_id", search).drop("other")
    )


def _with_block_counts(
    placed: DataFrame, group: str, search: ProjectionSearch, *totals: Column
) -> DataFrame:
    """Add how many parts the core and the rim of each row's group have, and any further totals."""
    shapes = stored(
        placed.groupBy(group).agg(
            F.ceil(F.count_if("in_core") / search.tile_vectors).alias("core_parts"),
            F.ceil(F.count_if(~F.col("in_core")) / search.tile_vectors).alias(
                "rim_parts"
            ),
            *totals,
        )
    )
    return placed.join(shapes, group)


def _find_non_core_links(
    shaped: DataFrame, group: str, search: ProjectionSearch
) -> DataFrame:
    """Compare, in bounded tiles, every pair of a group that does not lie wholly in its core."""

    def compare(rows: pa.Table) -> pa.Table:
        [(_, units)] = _normalize_by_dimension(rows["vector"].combine_chunks())
        tile = rows["tile"][0].as_py()
        parts = rows["part"].to_numpy()
        low, high = (np.flatnonzero(parts == tile[side]) for side in ("low", "high"))
        close = units[low] @ units[high].T >= search.threshold
        left, right = np.nonzero(
            np.triu(close, 1) if tile["low"] == tile["high"] else close
        )
        nodes = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        return summarize_links(nodes, copies, low[left], high[right])

    # The rim's parts are numbered first. They meet every part, and the core's meet only them.
    in_core = F.col("in_core")
    rim_parts = F.col("rim_parts")
    core_parts = F.col("core_parts")
    lot = F.xxhash64("node")
    part = F.when(in_core, rim_parts + F.pmod(lot, core_parts)).otherwise(
        F.pmod(lot, rim_parts)
    )
    met = F.sequence(F.lit(0), rim_parts - 1 + F.when(in_core, 0).otherwise(core_parts))
    sides = F.least("part", "met").alias("low"), F.greatest("part", "met").alias("high")
    return (
        shaped.where(rim_parts > 0)
        .select(
            group,
            "node",
            "vector",
            "copies",
            part.alias("part"),
            F.explode(met).alias("met"),
        )
        # As one key, a tile cannot reuse the join's partitioning, where a group is one task.
        .withColumn("tile", F.struct(group, *sides))
        .groupBy("tile")
        .applyInArrow(compare, LINK_REPORT_SCHEMA)
    )


def _with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    """Mark the vectors within half the threshold angle of their component's mean direction."""
    centres = stored(
        members.select(
            "class_id",
            F.posexplode(_normalize_vector(F.col("vector"))).alias("axis", "value"),
        )
        .groupBy("class_id", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("class_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
                "sum"
            )
        )
        .select("class_id", _normalize_vector(F.col("sum")).alias("centre"))
    )
    least_cosine = math.cos(math.acos(threshold) / 2) + _CORE_MARGIN
    in_core = _dot(_normalize_vector(F.col("vector")), F.col("centre")) >= least_cosine
    marked = members.join(centres, "class_id").withColumn(
        "in_core", in_core.eqNullSafe(True)
    )
    return marked.drop("centre")


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda one, other: one * other)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def _normalize_vector(vector: Column) -> Column:
    """A vector at length 1. Dividing by its largest component first keeps the squares finite."""

    def divided(values: Column, divisor: Column) -> Column:
        return let(
            divisor,
            lambda by: F.transform(values, lambda value: F.try_divide(value, by)),
        )

    largest = F.greatest(F.array_max(vector), -F.array_min(vector)).cast("double")
    return let(
        divided(vector, largest),
        lambda small: divided(small, F.sqrt(_dot(small, small))),
    )


def _normalize_by_dimension(vectors: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length that occurs: the positions of its vectors, and those vectors at length 1."""
    lengths = vectors.value_lengths().to_numpy()
    matrices = []
    for length in set(lengths.tolist()):
        places = np.flatnonzero(lengths == length)
        matrix = (
            vectors.take(places)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, length)
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        matrices.append(
            (places, matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
        )
    return matrices
