"""Customer accounts that belong to the same person.

Two accounts match if their names are at most two edits apart and they share an e-mail address, a
phone number or a birth date. A value may be shared by very many accounts, so they aren't compared in
pairs. Accounts that also have the same name are tied to one of them. Different names are compared only
where they have a part in common: a name cut into three parts keeps at least one of them whole, and
nearly in place, through any two edits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.operators.components import connected_groups

MOST_EDITS = 2


def plain_text(text: Column) -> Column:
    """Lower case, without outer white space, inner white space as one blank; null if empty."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))
    return F.when(plain != "", plain)


def contact_values(accounts: DataFrame) -> DataFrame:
    """customer_id, name and each value that the account may share with others."""
    digits = F.regexp_replace("phone", "[^0-9]", "")
    values = {
        "email": F.regexp_replace(F.lower("email"), r"(?U)^\s+|\s+$", ""), "phone": digits, "birth_date": F.col("birth_date").cast("string")}
    shared = F.explode(F.array(*[
        F.when(v != "", F.struct(F.lit(k).alias("kind"), v.alias("text"))) for k, v in values.items()]))
    named = accounts.select("customer_id", plain_text(F.col("full_name")).alias("name"), shared.alias("value"))
    return named.where("name is not null and value is not null")


def _parts(length: Column) -> list[tuple[Column, Column]]:
    """Start (from 0) and length of the parts that a name of this length is cut into."""
    sizes = [F.floor((length + k) / (MOST_EDITS + 1)).cast("int") for k in range(MOST_EDITS + 1)]
    starts = [F.lit(0), sizes[0], sizes[0] + sizes[1]]
    return list(zip(starts, sizes))


def _part_keys(names: DataFrame) -> DataFrame:
    """The parts of each name, by value, length and number."""
    size = F.char_length("name")
    keys = [F.struct(size.alias("size"), F.lit(k).alias("part"), F.substring("name", start + 1, length).alias("text"))
            for k, (start, length) in enumerate(_parts(size))]
    return names.withColumn("key", F.explode(F.array(*keys)))


def _searched_keys(names: DataFrame) -> DataFrame:
    """Where the parts of names up to two characters shorter may stand in each name."""
    keys = []
    for less in range(MOST_EDITS + 1):
        size = (F.char_length("name") - less).cast("int")
        for k, (start, length) in enumerate(_parts(size)):
            for shift in range(-((MOST_EDITS - less) // 2), (MOST_EDITS + less) // 2 + 1):
                at = start + shift
                fits = (size >= 1) & (at >= 0) & (at + length <= F.char_length("name"))
                keys.append(F.when(fits, F.struct(
                    size.alias("size"), F.lit(k).alias("part"), F.substring("name", at + 1, length).alias("text"))))
    return names.withColumn("key", F.explode(F.array_distinct(F.array_compact(F.array(*keys)))))


def close_names(names: DataFrame) -> DataFrame:
    """Pairs (a, b) of rows (value, name, first) with the same value and names one or two edits apart."""
    shorter, longer = _part_keys(names).alias("s"), _searched_keys(names).alias("l")
    met = longer.join(shorter, (F.col("l.value") == F.col("s.value")) & (F.col("l.key") == F.col("s.key"))
                      & (F.col("l.name") != F.col("s.name")))
    near = F.levenshtein("l.name", "s.name", MOST_EDITS).between(1, MOST_EDITS)
    return met.where(near).select(F.col("l.first").alias("a"), F.col("s.first").alias("b"))


def duplicate_customers(accounts: DataFrame, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """customer_id, person_id (the person's smallest customer_id) and accounts (how many the person has).

    Accounts linked by a chain of matches belong to one person. An account without a name, or that
    shares nothing, is a person of its own. `stored` writes a table where all executors can read it.
    """
    values = stored(contact_values(accounts))
    names = stored(values.groupBy("value", "name").agg(F.min("customer_id").alias("first")))
    same = values.join(names, ["value", "name"]).select(F.col("customer_id").alias("a"), F.col("first").alias("b")).where("a <> b")
    groups = connected_groups(same.unionByName(close_names(names)), stored)
    people = stored(
        accounts.select("customer_id").join(groups.withColumnRenamed("member", "customer_id"), "customer_id", "left")
        .select("customer_id", F.coalesce("group", "customer_id").alias("person_id")))
    return people.join(people.groupBy("person_id").agg(F.count("*").alias("accounts")), "person_id").select(
        "customer_id", "person_id", "accounts")
