"""One master name for all spellings of a customer.

Names that differ in one character, or in two swapped neighbours, are found by
equal keys: a name with one character left out, or with two swapped.  So no
name is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.operators.components import connected_components

#: Shorter names only match if they are equal after cleaning.
FUZZY_LENGTH = 10


def cleaned_name(name: Column) -> Column:
    """Lower case, with every run of characters other than letters and digits as one space."""
    return F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", " "))


def one_edit_apart(names: DataFrame) -> DataFrame:
    """(a, b) links between distinct `name`s that one edit turns into each other, with the same digits in the same order."""
    name, size = F.col("name"), F.char_length("name")
    known = names.where(size >= FUZZY_LENGTH).withColumn("digits", F.regexp_replace("name", r"[^\p{Nd}]", ""))
    part = lambda start, length: F.substr(name, start, length)
    without = lambda i: F.concat(part(F.lit(1), i - 1), part(i + 1, size))
    swapped = lambda i: F.concat(part(F.lit(1), i - 1), part(i + 1, F.lit(1)), part(i, F.lit(1)), part(i + 2, size))
    shorter = known.select("name", "digits", F.posexplode(F.transform(F.sequence(F.lit(1), size), without)).alias("at", "key"))
    # Equal but for the character at one place: all such names are linked to the first of them.
    replaced = shorter.withColumn("first", F.min("name").over(Window.partitionBy("digits", "at", "key"))).select(
        F.col("name").alias("a"), F.col("first").alias("b"))
    other = known.select(F.col("name").alias("b"), "digits", F.col("name").alias("key"))
    swaps = known.select("name", "digits", F.explode(F.transform(F.sequence(F.lit(1), size - 1), swapped)).alias("key"))
    turned = shorter.select("name", "digits", "key").unionByName(swaps).join(other, ["digits", "key"]).select(F.col("name").alias("a"), "b")
    return replaced.unionByName(turned).where("a != b").distinct()


def name_masters(lines: DataFrame, customer: str = "l3_customer_name") -> DataFrame:
    """Each spelling with its lines and revenue, its group's most frequent spelling and the number of spellings there."""
    spelled = lines.where(F.col(customer).isNotNull()).groupBy(F.col(customer).alias("l3_customer")).agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("net_revenue"), F.lit(0)).cast("decimal(38,2)").alias("net_revenue"))
    spelled = spelled.withColumn("name", cleaned_name(F.col("l3_customer")))
    groups = connected_components(
        one_edit_apart(spelled.select("name").distinct()).select(F.col("a"), F.col("b")), "a", "b")
    grouped = spelled.join(groups.withColumnRenamed("node", "name"), "name", "left").withColumn("group", F.coalesce("component", "name"))
    masters = grouped.groupBy("group").agg(
        F.min(F.struct(-F.col("lines"), "l3_customer"))["l3_customer"].alias("master_name"), F.count(F.lit(1)).alias("variants"))
    return grouped.join(masters, "group").select("l3_customer", "master_name", "variants", "lines", "net_revenue")
