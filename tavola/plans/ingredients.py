"""Recipes and ingredients: topping id lists resolved to names, labels, bills of materials.

Topping lists are ids joined by ', '; SQL NULL, '' and 'null' hold no ids. The small, fixed
dimension tables (pizza names, toppings, recipes) join to the lines by hash joins that Spark
broadcasts after checking their size. Labels per line look topping names up in one small map, so
lines are not shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.functions import id_tokens, id_values
from tavola.operators import apply_recipe, join_labels, most_frequent, number_rows, resolve_id_list
from tavola.operators.lists import sorted_label
from tavola.operators.pairs import co_occurrence
from tavola.plans.orders import delivered_lines
from tavola.sources import query

# Lines are numbered by these columns (NULLs first); the last two only break ties between
# lines that agree on the first four, so the numbering is deterministic on any input.
LINE_ORDER = ("order_id", "pizza_id", "exclusions", "extras", "customer_id", "order_time")
# Label wording of the original report (with its misspelling) and of the corrected one.
EXCLUDE_RECORDED = " - Exlude "
EXCLUDE_FIXED = " - Exclude "
EXTRA_LABEL = " - Extra "


def topping_names(pizza_toppings: DataFrame) -> DataFrame:
    return pizza_toppings.select(F.col("topping_id").alias("__id"), "topping_name")


def _with_ids(df: DataFrame, token: str = "token") -> DataFrame:
    return df.withColumn("__id", F.col(token).try_cast("long"))


@query("pizza_recipes", "pizza_names", "pizza_toppings")
def standard_ingredients(pizza_recipes: DataFrame, pizza_names: DataFrame,
                         pizza_toppings: DataFrame) -> DataFrame:
    """One row per recipe token with the pizza's and the topping's names (NULL if unknown)."""
    tokens = pizza_recipes.select("pizza_id", F.explode(F.split("toppings", ", ")).alias("token"))
    named = (_with_ids(tokens).join(pizza_names, "pizza_id", "left")
             .join(topping_names(pizza_toppings), "__id", "left"))
    return named.select("pizza_name", "topping_name").orderBy("pizza_name", "topping_name")


STANDARD_INGREDIENTS_SQL = """
WITH t AS (SELECT pizza_id, unnest(string_split(toppings, ', ')) AS token FROM pizza_recipes)
SELECT n.pizza_name, p.topping_name
FROM t LEFT JOIN pizza_names n ON t.pizza_id = n.pizza_id
LEFT JOIN pizza_toppings p ON TRY_CAST(t.token AS BIGINT) = p.topping_id
"""


def name_of_topping(pizza_toppings: DataFrame) -> Column:
    """All topping names as one map value keyed by topping id; the table is small and fixed."""
    entries = F.collect_list(F.struct("topping_id", "topping_name"))
    return pizza_toppings.agg(F.map_from_entries(entries)).scalar()


def _most_common(customer_orders: DataFrame, pizza_toppings: DataFrame, column: str):
    named = resolve_id_list(customer_orders.select(column), column, pizza_toppings, "topping_id",
                            "topping_name", keep_unknown=False, name="topping_name")
    return most_frequent(named, ["topping_name"], k=1, count_name="topping_count")


@query("customer_orders", "pizza_toppings")
def most_common_extra(customer_orders: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """The topping most often requested as an extra over all lines (ties: smallest name)."""
    return _most_common(customer_orders, pizza_toppings, "extras")


def _most_common_sql(column: str) -> str:
    return f"""
WITH t AS (
  SELECT unnest(string_split({column}, ', ')) AS token FROM customer_orders
  WHERE {column} IS NOT NULL AND {column} NOT IN ('', 'null'))
SELECT p.topping_name, COUNT(*) AS topping_count
FROM t JOIN pizza_toppings p ON TRY_CAST(t.token AS BIGINT) = p.topping_id
GROUP BY p.topping_name ORDER BY topping_count DESC, p.topping_name LIMIT 1
"""


MOST_COMMON_EXTRA_SQL = _most_common_sql("extras")


@query("customer_orders", "pizza_toppings")
def most_common_exclusion(customer_orders: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """The topping most often requested as an exclusion over all lines."""
    return _most_common(customer_orders, pizza_toppings, "exclusions")


MOST_COMMON_EXCLUSION_SQL = _most_common_sql("exclusions")


def _tagged_tokens(exclusions: str = "__x", extras: str = "__e") -> list:
    """Both token arrays of a line exploded into one row per token, with ``kind`` 'x' for an
    exclusion and 'e' for an extra read from the token's position (no lambdas). A line with
    no tokens gives one row with a NULL token."""
    return [F.size(exclusions).alias("__nx"),
            F.posexplode_outer(F.concat(exclusions, extras)).alias("__pos", "token")]


def _item_label(exclude_word: str) -> Column:
    """The pizza's name followed by what is left out and what is added, if anything."""
    return F.concat(
        F.col("pizza_name"),
        F.when(F.col("exclusions") != "", F.concat(F.lit(exclude_word), "exclusions"))
        .otherwise(""),
        F.when(F.col("extras") != "", F.concat(F.lit(EXTRA_LABEL), "extras")).otherwise(""))


def _labels(lines: DataFrame, keys: list[str], pizza_toppings: DataFrame,
            pizza_names: DataFrame, exclude_word: str) -> DataFrame:
    """Distinct sorted exclusion and extra names per group of ``keys`` and the item label."""
    # Split each list once; the arrays are used twice below.
    tokens = lines.select(*keys, id_tokens("exclusions").alias("__x"),
                          id_tokens("extras").alias("__e"))
    spread = tokens.select(*keys, *_tagged_tokens())
    spread = spread.select(
        *keys,
        F.when(F.col("__pos") < F.col("__nx"), "x").otherwise("e").alias("kind"),
        F.col("token").try_cast("long").alias("__id"))
    named = spread.join(topping_names(pizza_toppings), "__id", "left")
    # A set of (kind, name) pairs: at most two per topping whatever the group's size, and
    # combined before the shuffle, so a hot (order, pizza) group stays small.
    entry = F.when(F.col("topping_name").isNotNull(), F.struct("kind", "topping_name"))
    grouped = named.groupBy(*keys).agg(F.collect_set(entry).alias("__named"))

    def names_of(kind):
        chosen = F.filter("__named", lambda n: n["kind"] == kind)
        return sorted_label(F.transform(chosen, lambda n: n["topping_name"]))

    labelled = grouped.join(pizza_names, "pizza_id", "left").select(
        *keys, "pizza_name",
        names_of("x").alias("exclusions"), names_of("e").alias("extras"))
    return labelled.withColumn("customer_order", _item_label(exclude_word))


@query("customer_orders", "pizza_toppings", "pizza_names")
def order_item_labels(customer_orders: DataFrame, pizza_toppings: DataFrame,
                      pizza_names: DataFrame) -> DataFrame:
    """Item label per (order, pizza type) as originally reported: lines of one type in an
    order are merged, lines with a SQL NULL exclusion list are dropped, and 'Exclude' keeps
    the report's spelling 'Exlude'."""
    lines = customer_orders.filter(F.col("exclusions").isNotNull())
    out = _labels(lines, ["order_id", "pizza_id"], pizza_toppings, pizza_names,
                  EXCLUDE_RECORDED)
    return out.select("order_id", "pizza_id", "pizza_name", "exclusions", "extras",
                      "customer_order")


def _labels_sql(exclude_word: str, keys: str, where: str) -> str:
    return f"""
WITH lines AS (
  SELECT *, row_number() OVER () AS line FROM customer_orders {where}),
t AS (
  SELECT {keys}, 'x' AS kind, unnest(string_split(exclusions, ', ')) AS token FROM lines
  WHERE exclusions IS NOT NULL AND exclusions NOT IN ('', 'null')
  UNION ALL
  SELECT {keys}, 'e' AS kind, unnest(string_split(extras, ', ')) AS token FROM lines
  WHERE extras IS NOT NULL AND extras NOT IN ('', 'null')),
names AS (
  SELECT {keys},
    COALESCE(string_agg(DISTINCT p.topping_name, ', ' ORDER BY p.topping_name)
             FILTER (WHERE kind = 'x'), '') AS exclusions,
    COALESCE(string_agg(DISTINCT p.topping_name, ', ' ORDER BY p.topping_name)
             FILTER (WHERE kind = 'e'), '') AS extras
  FROM t JOIN pizza_toppings p ON TRY_CAST(t.token AS BIGINT) = p.topping_id
  GROUP BY {keys}),
groups AS (SELECT DISTINCT {keys}, order_id, pizza_id FROM lines)
SELECT g.order_id, g.pizza_id, n.pizza_name,
       COALESCE(x.exclusions, '') AS exclusions, COALESCE(x.extras, '') AS extras,
       n.pizza_name
         || CASE WHEN COALESCE(x.exclusions, '') <> '' THEN '{exclude_word}' || x.exclusions ELSE '' END
         || CASE WHEN COALESCE(x.extras, '') <> '' THEN '{EXTRA_LABEL}' || x.extras ELSE '' END
         AS customer_order
FROM groups g LEFT JOIN names x USING ({keys})
LEFT JOIN pizza_names n ON g.pizza_id = n.pizza_id
"""


ORDER_ITEM_LABELS_SQL = _labels_sql(EXCLUDE_RECORDED, "order_id, pizza_id",
                                    "WHERE exclusions IS NOT NULL")


@query("customer_orders", "pizza_toppings", "pizza_names")
def order_item_labels_fixed(customer_orders: DataFrame, pizza_toppings: DataFrame,
                            pizza_names: DataFrame) -> DataFrame:
    """Item label for every line, none dropped, with the names of its excluded and extra
    toppings and the correct spelling."""
    lines = customer_orders.withColumn("__names", name_of_topping(pizza_toppings))

    def names_in(column):
        names = F.transform(id_values(column), lambda i: F.try_element_at("__names", i))
        return sorted_label(F.filter(names, lambda n: n.isNotNull()))

    named = lines.join(pizza_names, "pizza_id", "left").select(
        "order_id", "pizza_id", "pizza_name", names_in("exclusions").alias("exclusions"),
        names_in("extras").alias("extras"))
    return named.withColumn("customer_order", _item_label(EXCLUDE_FIXED))


ORDER_ITEM_LABELS_FIXED_SQL = _labels_sql(EXCLUDE_FIXED, "line", "")


def numbered_lines(customer_orders: DataFrame, name: str = "rn") -> DataFrame:
    """Lines numbered 1..n by order id, pizza id, exclusions, extras (NULLs first)."""
    return number_rows(customer_orders, list(LINE_ORDER), name=name)


def recipe_entries(pizza_recipes: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Per pizza type, its recipe as an ordered array of (token, topping name) structs."""
    tokens = pizza_recipes.select("pizza_id", F.posexplode(id_tokens("toppings")).alias("pos", "token"))
    named = _with_ids(tokens).join(topping_names(pizza_toppings), "__id", "left")
    return named.groupBy("pizza_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "token", "topping_name"))),
                    lambda s: F.struct(s["token"].alias("token"),
                                       s["topping_name"].alias("name"))).alias("recipe"))


@query("customer_orders", "pizza_recipes", "pizza_toppings", "pizza_names")
def order_ingredient_lists(customer_orders: DataFrame, pizza_recipes: DataFrame,
                           pizza_toppings: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Ingredient list per numbered line as originally reported.

    The recipe minus excluded tokens; an ingredient also ordered as an extra gets '2x ';
    extras outside the recipe are ignored; entries are sorted by their whole text, so '2x '
    entries come first. A line whose whole recipe is excluded is left out.
    """
    lines = numbered_lines(customer_orders).select(
        "rn", "order_id", "pizza_id", id_tokens("exclusions").alias("__x"),
        id_tokens("extras").alias("__e"))
    recipes = recipe_entries(pizza_recipes, pizza_toppings)
    joined = (lines.join(recipes, "pizza_id", "left").join(pizza_names, "pizza_id", "left")
              .withColumn("recipe", F.coalesce("recipe", F.array().cast(
                  "array<struct<token:string,name:string>>"))))
    # The lambdas below read the split lists as columns, so each list is split once per line.
    excluded, extra = F.col("__x"), F.col("__e")
    kept = F.filter("recipe", lambda r: ~F.array_contains(excluded, r["token"]))
    entries = F.transform(
        F.filter(kept, lambda r: r["name"].isNotNull()),
        lambda r: F.when(F.array_contains(extra, r["token"]), F.concat(F.lit("2x "), r["name"]))
        .otherwise(r["name"]))
    wholly_excluded = (F.size("recipe") > 0) & (F.size(kept) == 0)
    named = F.concat(F.col("pizza_name"), F.lit(" - "), sorted_label(entries))
    return (joined.filter(~wholly_excluded)
            .select("rn", "order_id", "pizza_id", named.alias("order_name")))


ORDER_INGREDIENT_LISTS_SQL = """
WITH lines AS (
  SELECT *, row_number() OVER (ORDER BY order_id, pizza_id, exclusions NULLS FIRST,
                               extras NULLS FIRST, customer_id, order_time) AS rn
  FROM customer_orders),
recipe AS (
  SELECT r.pizza_id, t.token, p.topping_name
  FROM pizza_recipes r, unnest(string_split(r.toppings, ', ')) AS t(token)
  LEFT JOIN pizza_toppings p ON TRY_CAST(t.token AS BIGINT) = p.topping_id),
excl AS (
  SELECT DISTINCT rn, unnest(string_split(exclusions, ', ')) AS token FROM lines
  WHERE exclusions IS NOT NULL AND exclusions NOT IN ('', 'null')),
extr AS (
  SELECT DISTINCT rn, unnest(string_split(extras, ', ')) AS token FROM lines
  WHERE extras IS NOT NULL AND extras NOT IN ('', 'null')),
kept AS (
  SELECT l.rn, r.token, r.topping_name
  FROM lines l JOIN recipe r ON l.pizza_id = r.pizza_id
  WHERE NOT EXISTS (SELECT 1 FROM excl e WHERE e.rn = l.rn AND e.token = r.token)),
entries AS (
  SELECT k.rn,
    string_agg(DISTINCT CASE WHEN x.token IS NOT NULL THEN '2x ' || k.topping_name
                        ELSE k.topping_name END, ', '
               ORDER BY CASE WHEN x.token IS NOT NULL THEN '2x ' || k.topping_name
                        ELSE k.topping_name END) AS list,
    COUNT(*) AS kept_tokens
  FROM kept k LEFT JOIN extr x ON k.rn = x.rn AND k.token = x.token
  GROUP BY k.rn),
has_recipe AS (SELECT DISTINCT pizza_id FROM recipe)
SELECT l.rn, l.order_id, l.pizza_id, n.pizza_name || ' - ' || COALESCE(e.list, '') AS order_name
FROM lines l LEFT JOIN entries e ON l.rn = e.rn
LEFT JOIN pizza_names n ON l.pizza_id = n.pizza_id
WHERE e.rn IS NOT NULL OR l.pizza_id NOT IN (SELECT pizza_id FROM has_recipe)
"""


@query("customer_orders", "pizza_recipes", "pizza_toppings", "pizza_names")
def order_ingredient_lists_fixed(customer_orders: DataFrame, pizza_recipes: DataFrame,
                                 pizza_toppings: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Ingredient list with quantities for every numbered line: '<pizza>: a, 2xb, ...'.

    Quantity per topping = 1 if it is in the recipe and not excluded, plus its occurrences
    among the extras (extras outside the recipe count; exclusions never remove extras).
    Entries are sorted by topping name; quantity 1 is written as the bare name.
    """
    lines = numbered_lines(customer_orders).select(
        "rn", "order_id", "pizza_id", id_tokens("exclusions").alias("__x"),
        id_tokens("extras").alias("__e"))
    used = apply_recipe(lines, pizza_recipes, "pizza_id", remove=F.col("__x"), add=F.col("__e"))
    tokens = F.concat(F.array_distinct("kept"), F.col("__e"))
    listed = (used.select("rn", "order_id", "pizza_id",
                          F.transform(tokens, lambda t: t.try_cast("long")).alias("__ids"))
              .withColumn("__names", name_of_topping(pizza_toppings)))
    counted = F.transform(F.array_distinct("__ids"), lambda i: F.struct(
        F.try_element_at("__names", i).alias("name"),
        F.size(F.filter("__ids", lambda j: j == i)).alias("qty")))
    entries = F.transform(
        F.array_sort(F.filter(counted, lambda e: e["name"].isNotNull())),
        lambda e: F.when(e["qty"] == 1, e["name"]).otherwise(
            F.concat(e["qty"].cast("string"), F.lit("x"), e["name"])))
    return listed.join(pizza_names, "pizza_id", "left").select(
        "rn", "order_id", "pizza_id",
        F.concat("pizza_name", F.lit(": "), F.array_join(entries, ", ")).alias("order_name"))


ORDER_INGREDIENT_LISTS_FIXED_SQL = """
WITH lines AS (
  SELECT *, row_number() OVER (ORDER BY order_id, pizza_id, exclusions NULLS FIRST,
                               extras NULLS FIRST, customer_id, order_time) AS rn
  FROM customer_orders),
recipe AS (
  SELECT DISTINCT r.pizza_id, t.token
  FROM pizza_recipes r, unnest(string_split(r.toppings, ', ')) AS t(token)),
excl AS (
  SELECT DISTINCT rn, unnest(string_split(exclusions, ', ')) AS token FROM lines
  WHERE exclusions IS NOT NULL AND exclusions NOT IN ('', 'null')),
units AS (
  SELECT l.rn, r.token FROM lines l JOIN recipe r ON l.pizza_id = r.pizza_id
  WHERE NOT EXISTS (SELECT 1 FROM excl e WHERE e.rn = l.rn AND e.token = r.token)
  UNION ALL
  SELECT rn, unnest(string_split(extras, ', ')) AS token FROM lines
  WHERE extras IS NOT NULL AND extras NOT IN ('', 'null')),
qty AS (
  SELECT u.rn, p.topping_id, p.topping_name, COUNT(*) AS n
  FROM units u JOIN pizza_toppings p ON TRY_CAST(u.token AS BIGINT) = p.topping_id
  GROUP BY 1, 2, 3),
lists AS (
  SELECT rn, string_agg(CASE WHEN n = 1 THEN topping_name ELSE n || 'x' || topping_name END,
                        ', ' ORDER BY topping_name) AS list
  FROM qty GROUP BY rn)
SELECT l.rn, l.order_id, l.pizza_id, n.pizza_name || ': ' || COALESCE(s.list, '') AS order_name
FROM lines l LEFT JOIN lists s ON l.rn = s.rn LEFT JOIN pizza_names n ON l.pizza_id = n.pizza_id
"""


def topping_units(lines: DataFrame, pizza_recipes: DataFrame, pizza_toppings: DataFrame,
                  keys: list[str] = ()) -> DataFrame:
    """Units of each topping used by the lines, per group of ``keys``.

    A line uses every recipe token not equal to one of its exclusion tokens, plus every
    extra token (repeats count; exclusions never remove extras; tokens matching no topping
    are dropped). Units add up, so each line only emits its pizza, its distinct exclusion
    tokens and its extra tokens; these are counted by a partial aggregation before any
    shuffle, and the recipes are applied to the counts afterwards:
    ``units = lines x recipe - lines excluding a recipe token + extras``.
    """
    keys = list(keys)
    # Split each list once; the arrays are used twice below.
    tokens = lines.select(*keys, "pizza_id",
                          F.array_distinct(id_tokens("exclusions")).alias("__x"),
                          id_tokens("extras").alias("__e"))
    marks = F.concat(F.array(F.lit(None).cast("string")), F.col("__x"), F.col("__e"))
    spread = tokens.select(*keys, "pizza_id", F.size("__x").alias("__nx"),
                           F.posexplode(marks).alias("__pos", "token"))
    kind = (F.when(F.col("__pos") == 0, "pizza")
            .when(F.col("__pos") <= F.col("__nx"), "excluded").otherwise("extra"))
    counts = (spread.groupBy(*keys, "pizza_id", kind.alias("kind"), "token")
              .agg(F.count(F.lit(1)).alias("n")))
    recipe = (pizza_recipes.select("pizza_id", F.explode(id_tokens("toppings")).alias("r_token"))
              .groupBy(F.col("pizza_id").alias("r_pizza"), "r_token")
              .agg(F.count(F.lit(1)).alias("times")))
    # One pass over the counts: a pizza row takes its whole recipe, an exclusion row the
    # recipe entries it removes, an extra row nothing.
    applies = (F.col("pizza_id") == F.col("r_pizza")) & (
        (F.col("kind") == "pizza")
        | ((F.col("kind") == "excluded") & (F.col("token") == F.col("r_token"))))
    joined = counts.join(recipe, applies, "left")
    units = joined.select(
        *keys,
        F.when(F.col("kind") == "extra", F.col("token")).otherwise(F.col("r_token")).alias("token"),
        F.when(F.col("kind") == "extra", F.col("n"))
        .when(F.col("kind") == "pizza", F.col("n") * F.col("times"))
        .otherwise(-F.col("n") * F.col("times")).alias("units"))
    named = _with_ids(units).join(pizza_toppings.withColumnRenamed("topping_id", "__id"), "__id")
    return (named.groupBy(*keys, F.col("__id").alias("topping_id"), "topping_name")
            .agg(F.sum("units").cast("long").alias("units"))
            .filter(F.col("units") > 0))


@query("customer_orders", "runner_orders", "pizza_recipes", "pizza_toppings")
def ingredient_usage(customer_orders: DataFrame, runner_orders: DataFrame,
                     pizza_recipes: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Units of each topping in delivered pizzas, most used first."""
    units = topping_units(delivered_lines(customer_orders, runner_orders), pizza_recipes,
                          pizza_toppings)
    return (units.groupBy("topping_name").agg(F.sum("units").cast("long").alias("topping_count"))
            .orderBy(F.col("topping_count").desc(), "topping_name"))


INGREDIENT_USAGE_SQL = """
WITH lines AS (
  SELECT c.*, row_number() OVER () AS line
  FROM customer_orders c JOIN runner_orders r ON c.order_id = r.order_id
  WHERE r.pickup_time IS NOT NULL AND r.pickup_time <> 'null'),
recipe AS (
  SELECT r.pizza_id, t.token
  FROM pizza_recipes r, unnest(string_split(r.toppings, ', ')) AS t(token)),
excl AS (
  SELECT DISTINCT line, unnest(string_split(exclusions, ', ')) AS token FROM lines
  WHERE exclusions IS NOT NULL AND exclusions NOT IN ('', 'null')),
units AS (
  SELECT l.line, r.token FROM lines l JOIN recipe r ON l.pizza_id = r.pizza_id
  WHERE NOT EXISTS (SELECT 1 FROM excl e WHERE e.line = l.line AND e.token = r.token)
  UNION ALL
  SELECT line, unnest(string_split(extras, ', ')) AS token FROM lines
  WHERE extras IS NOT NULL AND extras NOT IN ('', 'null'))
SELECT p.topping_name, COUNT(*) AS topping_count
FROM units u JOIN pizza_toppings p ON TRY_CAST(u.token AS BIGINT) = p.topping_id
GROUP BY p.topping_name
"""


@query("customer_orders", "pizza_toppings")
def extra_topping_pairs(customer_orders: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """How many lines carry each unordered pair of distinct toppings among their extras."""
    lines = customer_orders.select(F.monotonically_increasing_id().alias("__line"),
                                   id_tokens("extras").alias("tokens"))
    lines = lines.filter(F.size("tokens") > 1)
    spread = _with_ids(lines.select("__line", F.explode("tokens").alias("token")))
    named = spread.join(topping_names(pizza_toppings), "__id")
    per_line = named.groupBy("__line").agg(F.collect_set("topping_name").alias("names"))
    return co_occurrence(per_line, "names", T.StringType(), names=("topping_a", "topping_b"),
                         count_name="lines")


EXTRA_TOPPING_PAIRS_SQL = """
WITH lines AS (SELECT extras, row_number() OVER () AS line FROM customer_orders),
t AS (
  SELECT DISTINCT l.line, p.topping_name
  FROM (SELECT line, unnest(string_split(extras, ', ')) AS token FROM lines
        WHERE extras IS NOT NULL AND extras NOT IN ('', 'null')) l
  JOIN pizza_toppings p ON TRY_CAST(l.token AS BIGINT) = p.topping_id)
SELECT a.topping_name AS topping_a, b.topping_name AS topping_b, COUNT(*) AS lines
FROM t a JOIN t b ON a.line = b.line AND a.topping_name < b.topping_name
GROUP BY 1, 2
"""


@query("customer_orders", "pizza_toppings")
def customer_extra_toppings(customer_orders: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """All toppings a customer ever added as extras, by name in one list, to greet them with suggestions.
    Customers without a known extra are absent."""
    added = resolve_id_list(customer_orders.select("customer_id", "extras"), "extras", pizza_toppings,
                            "topping_id", "topping_name", keep_unknown=False)
    return join_labels(added, ["customer_id"], "name", name="toppings")


CUSTOMER_EXTRA_TOPPINGS_SQL = """
SELECT customer_id, string_agg(DISTINCT topping_name, ', ' ORDER BY topping_name) AS toppings
FROM (SELECT customer_id, unnest(string_split(extras, ', ')) AS token FROM customer_orders
      WHERE extras NOT IN ('', 'null')) e
JOIN pizza_toppings t ON TRY_CAST(e.token AS BIGINT) = t.topping_id
GROUP BY 1
"""
