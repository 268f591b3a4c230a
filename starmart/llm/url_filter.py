"""Rule-based URL filtering with a logistic regression fallback, using only DataFrame functions.

The model's features are the distinct hashed character n-grams of a URL's host and path. Its weights
are a single fixed-size array, so scoring is a column expression with no join or shuffle.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import ascii_lower, let, or_empty, pack_columns, unpack_columns
from starmart.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, matching paths prefixed by `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TrainingConfig:
    """Feature and training settings. At most `max_examples` labelled URLs are sampled by hash."""

    gram_sizes: Sequence[int] = (3, 4, 5)
    buckets: int = 1 << 15
    max_examples: int = 10_000
    regularization: float = 0.001
    max_iterations: int = 50


@dataclass(frozen=True)
class UrlModel:
    """A fitted logistic regression model with one weight per n-gram hash bucket."""

    gram_sizes: Sequence[int]
    weights: Sequence[float]
    intercept: float

    def block_chance(self, host: Column, path: Column) -> Column:
        """Return the predicted probability that a URL should be blocked."""

        def compute_margin(weights: Column) -> Column:
            return F.aggregate(
                _ngram_hashes(host, path, self.gram_sizes),
                F.lit(self.intercept),
                # Matches the bucket that HashingTF assigns to a long value.
                lambda acc, ngram: acc
                + weights[F.pmod(F.hash(ngram), len(self.weights))],
            )

        margin = let(
            F.from_json(F.lit(json.dumps(self.weights)), "array<double>"),
            compute_margin,
        )
        return 1 / (1 + F.exp(-margin))


def train_url_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> UrlModel:
    """Train a model on a DataFrame with a `url` column and a boolean `blocked` label.

    Unlabelled rows and other columns are ignored, and examples are deduplicated. Unless both classes
    are present, the model predicts a constant: the smoothed fraction of blocked examples.
    """
    train_df = materialize(
        labelled_df.select("url", F.col("blocked").cast("double").alias("label"))
        .where(F.col("label").isNotNull())
        .distinct()
        .orderBy(F.xxhash64("url", "label"))
        .limit(config.max_examples)
        .select(
            "label", _ngram_hashes(*split_url("url"), config.gram_sizes).alias("grams")
        )
    )
    is_blocked = F.col("label") > 0
    n_blocked, n_allowed = train_df.agg(
        F.count_if(is_blocked), F.count_if(~is_blocked)
    ).first()
    if not (n_blocked and n_allowed):
        return UrlModel(
            config.gram_sizes, [0.0], math.log((n_blocked + 1) / (n_allowed + 1))
        )
    hashing_tf = HashingTF(
        numFeatures=config.buckets, inputCol="grams", outputCol="features"
    )
    lr_model = LogisticRegression(
        regParam=config.regularization,
        maxIter=config.max_iterations,
        standardization=False,
    ).fit(hashing_tf.transform(train_df))
    return UrlModel(
        config.gram_sizes, lr_model.coefficients.toArray().tolist(), lr_model.intercept
    )


def label_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Build training labels from the URLs that match a rule, for use without hand-labelled data."""
    verdict = find_longest_matching_rule(*split_url("url"), rules)["verdict"]
    return pages.select("url", (verdict == BLOCK).alias("blocked")).where(
        "blocked is not null"
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Classify each `url`, adding `host`, `path`, `rule`, `block_chance` and `verdict` columns.

    A matching rule takes precedence. Otherwise, the URL is blocked if its predicted probability
    exceeds `threshold`. A URL that is null or lacks `://` has an empty host and path and falls back
    to the model. Rows are classified independently, including duplicates, and the output columns
    overwrite columns of the same name.
    """
    parsed_df = pack_columns(pages, **dict(zip(("host", "path"), split_url("url"))))
    host, path, rule, probability = map(F.col, ("host", "path", "rule", "chance"))
    scored_df = parsed_df.withColumns(
        {
            "rule": find_longest_matching_rule(host, path, rules),
            "chance": model.block_chance(host, path),
        }
    )
    verdict = F.coalesce(
        rule["verdict"], F.when(probability > threshold, BLOCK).otherwise(ALLOW)
    )
    return unpack_columns(
        scored_df,
        host=host,
        path=path,
        rule=rule["name"],
        block_chance=probability,
        verdict=verdict,
    )


def split_url(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host after the first `://` and the path up to `?` or `#`."""
    host, path = (
        F.regexp_extract(or_empty(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return ascii_lower(host), path


def find_longest_matching_rule(
    host: Column, path: Column, rules: Sequence[Rule]
) -> Column:
    """Return the longest matching rule's `name` and `verdict`, or null. Block rules win ties."""
    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(r.name), r.verdict != BLOCK, r.name)
        )
    ]
    return F.coalesce(*matches, F.lit(None).cast("struct<name string, verdict string>"))


def _ngram_hashes(host: Column, path: Column, sizes: Sequence[int]) -> Column:
    """Hash the distinct host and path n-grams, with boundary markers, namespaced by component."""

    def hash_component(name: str, component: Column) -> Column:
        padded = F.concat(F.lit("^"), component, F.lit("$"))
        # A lookahead extracts overlapping n-grams in one pass; each substring call would rescan.
        ngrams = (
            F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{size}}}))."))
            for size in sizes
        )
        return F.transform(
            F.concat(*ngrams), lambda ngram: F.xxhash64(F.lit(name), ngram)
        )

    return F.array_distinct(
        F.concat(hash_component("host", host), hash_component("path", path))
    )
