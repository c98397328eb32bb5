"""People who are registered under several user ids."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse import sources
from starhouse.functions.text import normalize_phone
from starhouse.operators.components import connected_components
from starhouse.session import stage

NO_BIRTH_DAY = _dt.date(1900, 1, 1)
EDITS = 2  # single characters that may differ between two spellings of a name


def _part(name: Column, of_length: Column, place: int, shift: int) -> Column:
    """The ``place``-th of ``EDITS`` + 1 parts of a name of a given length, moved by ``shift`` characters."""
    low, high = (F.floor(of_length * p / (EDITS + 1)).cast("int") for p in (place, place + 1))
    inside = (of_length > 0) & (low + shift >= 0) & (high + shift <= F.length(name))
    return F.when(inside, F.struct(of_length.alias("length"), F.lit(place).alias("place"),
                                   F.substring(name, low + shift + 1, high - low).alias("part")))


def name_parts(name: Column) -> tuple[Column, Column]:
    """Parts of a name to be looked up, and those under which it looks for names not longer than itself.

    Of the parts of a name, ``EDITS`` changes leave at least one as it is.  It then stands in
    the other name, moved by no more characters than were inserted or deleted before it, so two names
    within ``EDITS`` changes always share an entry.
    """
    own = [_part(name, F.length(name), i, 0) for i in range(EDITS + 1)]
    sought = [_part(name, F.length(name) - longer, i, shift) for longer in range(EDITS + 1) for i in range(EDITS + 1)
              for shift in range(max(-i, longer - (EDITS - i)), min(i, longer + EDITS - i) + 1)]
    return F.array_compact(F.array(*own)), F.array_distinct(F.array_compact(F.array(*sought)))


def latest_traits(exports: DataFrame) -> DataFrame:
    """``user_id`` with ``name``, ``born`` and ``phone`` in the last export that has the user; unknown ones are NULL."""
    last = exports.where("id is not null").groupBy(F.col("id").alias("user_id")).agg(
        F.max(F.struct("snapshot_at", "name", "phone", "date_of_birth")).alias("u"))
    name, born = F.trim(F.regexp_replace(F.lower("u.name"), r"\s+", " ")), F.to_date("u.date_of_birth")
    known = (born != F.lit(NO_BIRTH_DAY)) & (born <= F.to_date("u.snapshot_at"))
    return last.select("user_id", F.when(name != "", name).alias("name"), F.when(known, born).alias("born"),
                       normalize_phone(F.col("u.phone")).alias("phone"))


def link_people(users: DataFrame) -> DataFrame:
    """Groups of users of whom two traits out of name, birth day and phone agree.

    Names are only compared where the birth day or the phone is equal and a part of the
    name too.  Users with equal birth day and phone are linked through the smallest id, and
    counted instead of paired.  Returns ``user_id``, ``person_id`` (the group's smallest id),
    ``group_size`` and ``matches``, the users that each matches directly.
    """
    users = stage(users, "users")
    same = users.where("born is not null and phone is not null").groupBy("born", "phone").agg(
        F.count(F.lit(1)).alias("n"), F.min("user_id").alias("first")).where("n > 1")
    same = stage(users.join(same, ["born", "phone"]).select("user_id", "first", (F.col("n") - 1).alias("matches")), "same")
    own, sought = name_parts(F.col("name"))
    traits = F.array_compact(F.array(F.when(F.col("born").isNotNull(), F.xxhash64(F.lit("born"), "born")),
                                     F.when(F.col("phone").isNotNull(), F.xxhash64(F.lit("phone"), "phone"))))
    named = users.where("name is not null").select("user_id", "name", F.explode(traits).alias("trait"))

    def entries(parts: Column, user: str) -> DataFrame:
        return named.select(F.col("user_id").alias(user), "trait", F.explode(parts).alias("part")).select(
            user, F.xxhash64("trait", "part").alias("entry"))

    pairs = (entries(own, "a").join(entries(sought, "b"), "entry").where("a != b")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    both = F.coalesce((F.col("u.born") == F.col("v.born")) & (F.col("u.phone") == F.col("v.phone")), F.lit(False))
    one = (F.col("u.born") == F.col("v.born")) | (F.col("u.phone") == F.col("v.phone"))
    links = stage(pairs.join(users.alias("u"), F.col("a") == F.col("u.user_id"))
                  .join(users.alias("v"), F.col("b") == F.col("v.user_id"))
                  .where(one & ~both & (F.levenshtein("u.name", "v.name", EDITS) >= 0)).select("a", "b"), "alike")
    matches = (links.select(F.col("a").alias("user_id"), F.lit(1).alias("matches"))
               .union(links.select("b", F.lit(1))).union(same.select("user_id", "matches"))
               .groupBy("user_id").agg(F.sum("matches").alias("matches")))
    groups = stage(connected_components(links.select(F.col("a").alias("u"), F.col("b").alias("v"))
                                        .union(same.select("user_id", "first"))), "people")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").join(matches, F.col("node") == F.col("user_id")).select(
        "user_id", F.col("component").alias("person_id"), "group_size", "matches")


def same_person_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users to review because they may be one person, judged by their latest exported values."""
    return link_people(latest_traits(sources.read_user_snapshots(spark, source_dir)))
