"""The most similar peers of every distribution customer, and what they pay for the same products.

Similarity weighs how far two customers' purchases overlap and how close their
totals are.  Each customer becomes one row with its totals and its share of
every product.  The customers are dealt into blocks, and each task compares two
blocks through lists of a product's buyers, so customers without a common
product never meet.  Only a customer's nearest peers leave a task: the data
moved between tasks grows with the purchases and blocks, not with the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.runtime import materialize

CUSTOMER, PRODUCT = "bill_to_customer_id", "product_id"
PEERS = 10
#: Shares of the score: overlap of revenue, quantity and channels by their shares, and ratios of totals.
MIX_WEIGHTS = {"revenue": 0.409, "quantity": 0.182}
CHANNEL_WEIGHT = 0.019
TOTAL_WEIGHTS = {"units": 0.15, "spend": 0.15, "orders": 0.045, "days": 0.045}
MONEY = "decimal(38,2)"
#: The columns of the distribution ledger that peers and prices are taken from.
SALES_COLUMNS = [CUSTOMER, PRODUCT, "is_return", "ship_qty", "net_revenue", "ledger_id", "order_date", "order_channel"]
#: Purchases (customer and product) that a block of customers holds on average, and the least number of blocks.
BLOCK_PURCHASES = 1_000_000
LEAST_BLOCKS = 4


def sales(lines: DataFrame) -> DataFrame:
    """Lines that sold something at a known price: no returns, a positive quantity and some revenue figure."""
    return lines.where("is_return is distinct from 1 and ship_qty > 0 and net_revenue is not null")


def purchases(lines: DataFrame) -> DataFrame:
    """Quantity and revenue of every customer and product."""
    return sales(lines).groupBy(CUSTOMER, PRODUCT).agg(
        F.sum("ship_qty").cast(MONEY).alias("quantity"), F.sum("net_revenue").cast(MONEY).alias("revenue"))


def _mixes(bought: DataFrame) -> DataFrame:
    """(customer, products, revenue, quantity): what part of its purchases a customer spends on each product, as arrays."""
    size = lambda c: F.greatest(F.col(c).cast("double"), F.lit(0.0))
    held = bought.groupBy(F.col(CUSTOMER).alias("customer")).agg(
        F.collect_list(F.struct(F.col(PRODUCT).alias("product"), *[size(c).alias(c) for c in MIX_WEIGHTS])).alias("mix"),
        *[F.sum(size(c)).alias(f"_{c}") for c in MIX_WEIGHTS])
    share = lambda c: F.transform(F.col("mix")[c], lambda x: F.coalesce(F.try_divide(x, F.col(f"_{c}")), F.lit(0.0)))
    return held.select("customer", F.col("mix.product").alias("products"), *[share(c).alias(c) for c in MIX_WEIGHTS])


def _totals(lines: DataFrame) -> DataFrame:
    """(customer, sizes, channels, channel_shares): sizes that are compared by their ratio, and the share of lines per order channel."""
    rows = sales(lines)
    sizes = rows.groupBy(F.col(CUSTOMER).alias("customer")).agg(
        F.sum("ship_qty").cast("double").alias("units"), F.greatest(F.sum("net_revenue").cast("double"), F.lit(0.0)).alias("spend"),
        F.count_distinct("ledger_id").cast("double").alias("orders"), F.count_distinct("order_date").cast("double").alias("days"))
    by_channel = rows.where("order_channel is not null").groupBy(F.col(CUSTOMER).alias("customer"), "order_channel").count()
    share = F.col("count") / F.sum("count").over(Window.partitionBy("customer"))
    channels = by_channel.withColumn("share", share).groupBy("customer").agg(F.collect_list(F.struct("order_channel", "share")).alias("_c"))
    none = lambda kind: F.array().cast(f"array<{kind}>")
    return sizes.join(channels, "customer", "left").select(
        "customer", *TOTAL_WEIGHTS, F.coalesce("_c.order_channel", none("string")).alias("channels"),
        F.coalesce("_c.share", none("double")).alias("channel_shares"))


def _postings(keys: pd.Series, *values: pd.Series) -> tuple[np.ndarray, ...]:
    """The lists of all rows as one table ordered by key: keys, row numbers and values."""
    row = np.repeat(np.arange(len(keys)), keys.map(len).to_numpy(dtype=np.int64))
    flat = np.concatenate(keys.to_list())
    order = np.argsort(flat, kind="stable")
    return flat[order], row[order], *[np.concatenate(v.to_list())[order] for v in values]


def _nearest_in_block(peers: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """A comparison of the customers of one block with those of another: the `peers` nearest of each."""

    def compare(seekers: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(seekers) and len(others):
            names, count = others["customer"].to_numpy(), len(others)
            products, owners, *shares = _postings(others["products"], *[others[c] for c in MIX_WEIGHTS])
            sizes = {c: others[c].to_numpy() for c in TOTAL_WEIGHTS}
            by_channel = {}
            for i, (channels, parts) in enumerate(zip(others["channels"], others["channel_shares"])):
                for channel, part in zip(channels, parts):
                    by_channel.setdefault(channel, ([], []))[0].append(i)
                    by_channel[channel][1].append(part)
            by_channel = {c: (np.array(i), np.array(part)) for c, (i, part) in by_channel.items()}
            for a in seekers.itertuples(index=False):
                first = np.searchsorted(products, a.products, "left")
                buyers = np.searchsorted(products, a.products, "right") - first
                at = np.repeat(first - np.cumsum(buyers) + buyers, buyers) + np.arange(buyers.sum())
                who = owners[at]
                overlap = sum(w * np.minimum(part[at], np.repeat(getattr(a, c), buyers)) for (c, w), part in zip(MIX_WEIGHTS.items(), shares))
                score = np.bincount(who, overlap, count).astype(float)
                for c, w in TOTAL_WEIGHTS.items():
                    own, larger = getattr(a, c), np.maximum(sizes[c], getattr(a, c))
                    score += w * np.divide(np.minimum(sizes[c], own), larger, out=np.ones(count), where=larger != 0)
                for channel, part in zip(a.channels, a.channel_shares):
                    if channel in by_channel:
                        score[by_channel[channel][0]] += CHANNEL_WEIGHT * np.minimum(by_channel[channel][1], part)
                met = np.zeros(count, dtype=bool)
                met[who] = True
                met &= names != a.customer
                near = np.flatnonzero(met)
                if len(near) > peers:  # all that may tie with the last place stay for now
                    near = near[score[near] >= np.partition(score[near], -peers)[-peers] - 1e-8]
                    near = near[np.lexsort((names[near], -np.round(score[near], 9)))[:peers]]
                found.append((np.full(len(near), a.customer), names[near], score[near]))
        columns = [np.concatenate(c) for c in zip(*found)] or [[], [], []]
        return pd.DataFrame(dict(zip(("a", "b", "similarity"), columns)))

    return compare


def nearest_peers(lines: DataFrame, peers: int = PEERS, block_purchases: int = BLOCK_PURCHASES) -> DataFrame:
    """The `peers` most similar customers of every customer, among those that bought one of its products.

    `similarity` is 1 for equal purchases.  Ties, to nine places, go to the
    smaller customer id.  Customers that share no product are never peers.
    """
    customers = materialize(_mixes(purchases(lines)).join(_totals(lines), "customer"))
    bought = customers.agg(F.sum(F.size("products"))).first()[0] or 0
    blocks = max(LEAST_BLOCKS, math.ceil(bought / block_purchases))
    own, every = F.pmod(F.xxhash64("customer"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    fresh = [F.col(c).alias(c) for c in customers.columns]  # the two sides of a cogroup may not share columns
    seekers = customers.select(*fresh, own.alias("block"), every.alias("other_block")).groupBy("block", "other_block")
    others = customers.select(*fresh, own.alias("other_block"), every.alias("block")).groupBy("block", "other_block")
    scored = seekers.cogroup(others).applyInPandas(_nearest_in_block(peers), "a long, b long, similarity double")
    best = Window.partitionBy("a").orderBy(F.round("similarity", 9).desc(), "b")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= peers).select(
        F.col("a").alias(CUSTOMER), F.col("b").alias("peer_customer_id"), F.col("rank").cast("int").alias("peer_rank"), "similarity")


def price_gaps(lines: DataFrame, peers: DataFrame) -> DataFrame:
    """What each customer pays for a product against its peers' average price, and the money in between.

    A positive gap is what the customer saves on its quantity; products that no
    peer bought have no row.
    """
    bought = materialize(purchases(lines))
    theirs = bought.select(F.col(CUSTOMER).alias("peer_customer_id"), PRODUCT, F.col("quantity").alias("q"), F.col("revenue").alias("r"))
    pooled = peers.select(CUSTOMER, "peer_customer_id").join(theirs, "peer_customer_id").groupBy(CUSTOMER, PRODUCT).agg(
        F.count(F.lit(1)).alias("peers"), (F.sum("r").cast("double") / F.sum("q").cast("double")).alias("peer_price"))
    price = F.col("revenue").cast("double") / F.col("quantity").cast("double")
    return bought.join(pooled, [CUSTOMER, PRODUCT]).select(
        CUSTOMER, PRODUCT, "quantity", price.alias("price"), "peers", "peer_price",
        ((F.col("peer_price") - price) * F.col("quantity").cast("double")).alias("gap"))
