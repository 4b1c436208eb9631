"""Account-level analyses of the source table: accounts linked by a shared phone, and
near-duplicate usernames within a city."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.functions.text import strip_spaces
from ferry.session import use_utc
from ferry.sources.tables import read_table


def phone_link_key(phone: F.Column) -> F.Column:
    """Last nine digits of the phone with any ' ext.' suffix removed; NULL below nine digits."""
    base = F.substring_index(phone, " ext.", 1)
    digits = F.regexp_replace(base, r"[^0-9]", "")
    return F.when(F.length(digits) >= 9, F.substring(digits, -9, 9))


def phone_components(source: DataFrame) -> DataFrame:
    """(id, component_id): accounts grouped by connected components of the shared-phone relation.

    Each account has one phone and so at most one link key; two accounts are linked exactly
    when their keys are equal, so the components are the groups of equal keys, and an
    account without a key is its own component. The smallest id per key comes from a
    partially aggregated group-by (a very common key collapses map-side), joined back on
    the key. Accounts without a key stay out of that join.
    """
    keyed = source.select("id", phone_link_key(F.col("phone")).alias("link"))
    linked = keyed.filter(F.col("link").isNotNull())
    smallest = linked.groupBy("link").agg(F.min("id").alias("component_id"))
    alone = keyed.filter(F.col("link").isNull()).select("id", F.col("id").alias("component_id"))
    return linked.join(smallest, "link").select("id", "component_id").unionByName(alone)


def resolve_account_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source account with the smallest id of its shared-phone component."""
    use_utc(spark)
    return phone_components(read_table(spark, tables_dir, "user_source"))


def shingles(name: str | F.Column, width: int = 3) -> F.Column:
    """The distinct substrings of ``width`` characters of a name of at least that length."""
    text = F.col(name) if isinstance(name, str) else name
    starts = F.sequence(F.lit(1), F.char_length(text) - (width - 1))
    return F.array_distinct(F.transform(starts, lambda i: F.substr(text, i, F.lit(width))))


def _part(hashes: str, parts: F.Column, number: F.Column, seed: int) -> F.Column:
    """One number for the hashes that fall into part ``number`` when they are dealt out over ``parts``; 0 for none."""
    inside = F.filter(hashes, lambda h: F.pmod(F.xxhash64(h, F.lit(seed)), parts) == number)
    return F.aggregate(inside, F.lit(0).cast("long"), lambda total, h: total.bitwiseXOR(h))


def _meeting_keys(names: DataFrame, threshold: float) -> DataFrame:
    """(key, name_id, n, bits): keys of which any two names of a city with Jaccard >= ``threshold`` share one or more.

    Such sets of up to m shingles differ in at most d = 2m(1-t)/(1+t) of them. Dealt out over d + 1 parts by hash, at least
    one part is therefore equal in both. m is the largest size of a band of sizes; a name takes part in all bands in which
    a partner of its size or more can lie. An empty part says little, so there the shingles are dealt out a second time.
    ``bits`` sets one of 64 bits for each shingle.
    """
    width = math.log(1 / threshold) / 2 if threshold < 1 else 1.0
    band = lambda size: F.floor(F.log(size) / width)
    largest = F.floor(F.exp((F.col("band") + 1) * width) + 1e-6)
    parts = F.floor(2 * largest * (1 - threshold) / (1 + threshold) + 1e-6) + 1
    hashed = names.select("name_id", "city", F.transform(shingles("norm"), lambda s: F.xxhash64(s)).alias("hashes"))
    sized = hashed.withColumn("n", F.size("hashes")).withColumn("bits", F.aggregate(
        "hashes", F.lit(0).cast("long"), lambda bits, h: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(h, F.lit(64)).cast("int")))))
    banded = sized.withColumn("band", F.explode(F.sequence(band(F.col("n")), band(F.col("n") / threshold + 1e-6)))).withColumn("parts", parts)
    first = banded.withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))) \
        .withColumn("part", _part("hashes", F.col("parts"), F.col("i"), 1))
    again = F.when(F.col("part") == 0, F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array(F.lit(-1).cast("long")))
    second = first.withColumn("j", F.explode(again))
    other = F.when(F.col("j") >= 0, _part("hashes", F.col("parts"), F.col("j"), 2))
    return second.select(F.xxhash64("city", "band", "i", "part", "j", other).alias("key"), "name_id", "n", "bits")


def near_duplicate_names(source: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of accounts in the same city whose name shingle sets have Jaccard >= ``threshold``.

    Exact. Equal names of a city are compared once and stand for all their accounts. Names meet where they share a
    key (``_meeting_keys``); of those, only pairs whose 64 bits are close enough leave the join, so what is stored grows with
    the names and the pairs found, not with the pairs looked at. The joins merge sorted rows: a few columns of a table look small
    enough to be sent to every task, but one name has many keys.
    """
    norm = F.regexp_replace(F.lower(strip_spaces("username")), r"[0-9]", "")
    accounts = source.select("id", "city", norm.alias("norm")).filter(F.col("city").isNotNull() & (F.char_length("norm") >= 3)).distinct()
    copies = accounts.withColumn("name_id", F.min("id").over(Window.partitionBy("city", "norm")))
    names = copies.filter(F.col("id") == F.col("name_id")).select("name_id", "city", "norm")
    keys = _meeting_keys(names, threshold)
    a, b = keys.alias("a"), keys.hint("merge").alias("b")
    apart = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits")))
    met = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.name_id") < F.col("b.name_id")) &
                 (apart <= (F.col("a.n") + F.col("b.n")) * ((1 - threshold) / (1 + threshold)) + 1e-6))
    met = met.select(F.col("a.name_id").alias("name_a"), F.col("b.name_id").alias("name_b")).distinct()
    texts = [names.select(F.col("name_id").alias(f"name_{s}"), F.col("city").alias(f"city_{s}"), F.col("norm").alias(f"norm_{s}")) for s in "ab"]
    sa, sb = shingles("norm_a"), shingles("norm_b")
    scored = met.join(texts[0].hint("merge"), "name_a").join(texts[1].hint("merge"), "name_b").filter("city_a = city_b").select(
        "name_a", "name_b", (F.size(F.array_intersect(sa, sb)) / F.size(F.array_union(sa, sb))).alias("similarity"))
    near = scored.filter(F.col("similarity") >= threshold)
    of = {s: copies.select(F.col("name_id").alias(f"name_{s}"), F.col("id").alias(f"id_{s}")).hint("merge") for s in "ab"}
    different = near.join(of["a"], "name_a").join(of["b"], "name_b").select(
        F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b"), "similarity")
    equal = of["a"].join(of["b"], (F.col("name_a") == F.col("name_b")) & (F.col("id_a") < F.col("id_b"))).select("id_a", "id_b", F.lit(1.0).alias("similarity"))
    return different.unionByName(equal)


def fuzzy_duplicate_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of same-city accounts whose usernames are near copies, with their Jaccard similarity."""
    use_utc(spark)
    return near_duplicate_names(read_table(spark, tables_dir, "user_source"))
