"""Id lists packed in text: resolving ids to names, sorted label lists and bills of materials."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavola.functions.text import id_tokens


def resolve_id_list(df: DataFrame, column: str, lookup: DataFrame, id_col: str, name_col: str,
                    explode: bool = True, keep_unknown: bool = True,
                    name: str = "name") -> DataFrame:
    """Delimited ids in ``column`` resolved to names from ``lookup``.

    With ``explode`` there is one output row per token (repeats kept, blank lists give no
    row), carrying the token and its name; unknown ids give a NULL name, or no row when
    ``keep_unknown`` is false. Without ``explode`` each input row gains an array of the names
    of its known ids, in written order; that form regroups on a per-row id.
    """
    names = lookup.select(F.col(id_col).alias("__id"), F.col(name_col).alias(name))
    if explode:
        tokens = df.withColumn("token", F.explode(id_tokens(column)))
        tokens = tokens.withColumn("__id", F.col("token").try_cast("long"))
        how = "left" if keep_unknown else "inner"
        return tokens.join(names, "__id", how).drop("__id")
    row = "__row"
    columns = df.columns
    keyed = df.withColumn(row, F.monotonically_increasing_id())
    spread = keyed.select(row, *columns,
                          F.posexplode_outer(id_tokens(column)).alias("__pos", "token"))
    spread = spread.withColumn("__id", F.col("token").try_cast("long")).join(names, "__id", "left")
    entry = F.when(F.col(name).isNotNull(), F.struct("__pos", name))
    # One shuffle on the per-row key; the row's own columns travel with it.
    listed = spread.groupBy(row).agg(*[F.first(c).alias(c) for c in columns],
                                     F.array_sort(F.collect_list(entry)).alias("__named"))
    return listed.select(*columns, F.transform("__named", lambda s: s[name]).alias(name))


def join_labels(df: DataFrame, keys: Sequence[str], column: str, sep: str = ", ",
                name: str | None = None) -> DataFrame:
    """Per group, the distinct non-NULL values of ``column`` sorted and joined by ``sep``.

    A group without values gets ''. The set per group is bounded by the values' domain and
    is built by a partial aggregation.
    """
    label = F.array_join(F.array_sort(F.collect_set(column)), sep)
    return df.groupBy(*keys).agg(label.alias(name or column))


def sorted_label(values: Column, sep: str = ", ") -> Column:
    """Distinct values of an array column sorted ascending and joined by ``sep``."""
    return F.array_join(F.array_sort(F.array_distinct(values)), sep)


def apply_recipe(lines: DataFrame, recipes: DataFrame, key: str, remove: Column, add: Column,
                 recipe_col: str = "toppings", name: str = "items") -> DataFrame:
    """Bill of materials per line: the recipe's tokens minus ``remove``, plus ``add``.

    ``remove`` and ``add`` are array-of-token Columns of the line. It is a bag: every recipe
    token not named in ``remove`` stays (repeats kept), and every token of ``add`` is
    appended, so a removal never cancels an addition. Adds ``kept`` (the recipe part) and
    ``name`` (recipe part plus additions). Lines whose key has no recipe get an empty recipe.
    """
    base = recipes.select(F.col(key), id_tokens(recipe_col).alias("recipe_tokens"))
    joined = lines.join(base, key, "left").withColumn(
        "recipe_tokens", F.coalesce("recipe_tokens", F.array().cast("array<string>")))
    removed = remove
    kept = F.filter("recipe_tokens", lambda t: ~F.array_contains(removed, t))
    return joined.withColumn("kept", kept).withColumn(name, F.concat(F.col("kept"), add))
