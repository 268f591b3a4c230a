"""The staging steps between a raw table and the warehouse: conform, validate, deduplicate."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import alias_columns

BROKEN_RULES = "broken_rules"


def conform(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Select only the warehouse columns in `mapping`, each from a source column or expression."""
    expressions = {
        name: F.col(source) if isinstance(source, str) else source
        for name, source in mapping.items()
    }
    return df.select(*alias_columns(expressions))


def flag_foreign_key_match(
    df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    primary_key: str,
    flag_col: str,
) -> DataFrame:
    """Add `flag_col`, indicating whether `foreign_key` matches a primary key in `parent_df`."""
    keys_df = parent_df.select(F.col(primary_key).alias("_parent_key"))
    joined_df = df.join(keys_df, F.col(foreign_key) == F.col("_parent_key"), "left")
    return joined_df.withColumn(flag_col, F.col("_parent_key").isNotNull()).drop(
        "_parent_key"
    )


def check_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add `broken_rules`, listing the rules that evaluate to false or null; null if all pass."""
    violations = [F.when(~rule.eqNullSafe(True), name) for name, rule in rules.items()]
    return df.withColumn(
        BROKEN_RULES, F.nullif(F.concat_ws(",", *violations), F.lit(""))
    )


def split_valid_and_rejected(checked_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `check_rules` into valid and rejected rows, without dropping any."""
    is_valid = F.col(BROKEN_RULES).isNull()
    return checked_df.where(is_valid).drop(BROKEN_RULES), checked_df.where(~is_valid)


def keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate to the last row per key by `order`, adding `aggregates` over all the key's rows.

    Uses an aggregation rather than a window, so skewed keys are reduced before the shuffle.
    """
    return _keep(F.max, df, keys, order, aggregates)


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate like `keep_last`, but keep the first row per key by `order`."""
    return _keep(F.min, df, keys, order, aggregates)


def _keep(agg_func, df, keys, order, aggregates) -> DataFrame:
    value_columns = [name for name in df.columns if name not in (*keys, *order)]
    selected_row = agg_func(F.struct(*order, *value_columns)).alias("_winner")
    deduplicated_df = df.groupBy(*keys).agg(selected_row, *alias_columns(aggregates))
    return deduplicated_df.select("*", "_winner.*").select(*df.columns, *aggregates)
