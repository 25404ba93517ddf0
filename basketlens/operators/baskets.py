"""What products are bought together, and what to offer a customer next."""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.cleaning import CLEANED_LINES_SQL
from basketlens.session import checkpoint

#: The products with most holders, whose pairs are counted by matrix products; rarer ones meet others in a join.
POPULAR = 4096
#: Products of one holder that a task of that join pairs with all others of that holder.
PRODUCTS_A_TASK = 1000
#: Sets of three or more products that one pass over the baskets counts.
SETS_A_PASS = 500_000


def purchased(clean: DataFrame) -> DataFrame:
    """Cleaned lines that sold a product: not cancelled, with a stock code."""
    return clean.where(~F.col("is_cancelled") & F.col("stock_code").isNotNull())


def product_sets(clean: DataFrame, holder: str) -> DataFrame:
    """The distinct products (``items``) of every ``holder``, an invoice or a customer."""
    return checkpoint(purchased(clean).groupBy(F.col(holder).alias("holder")).agg(F.collect_set("stock_code").alias("items")))


def product_holders(sets: DataFrame) -> DataFrame:
    """How many sets hold each product: ``stock_code`` and ``holders``."""
    return checkpoint(sets.select(F.explode("items").alias("stock_code")).groupBy("stock_code").agg(F.count(F.lit(1)).alias("holders")))


def _held(items: pa.Array, names: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and place in ``names`` of every item that is there."""
    rows = np.asarray(pc.list_parent_indices(items))
    places = np.asarray(pc.fill_null(pc.index_in(pc.list_flatten(items), names), -1))
    return rows[places >= 0], places[places >= 0]


def common_holders(sets: DataFrame, holders: DataFrame) -> DataFrame:
    """How many sets hold ``both`` products of each pair (``one``, ``other``, either way round) that any set holds.

    ``holders`` names the products to pair.  Every task sums up the popular ones
    in one matrix, so its rows don't grow with the sets.  A pair with a rarer
    product has a row for each of its few holders; one who holds very many
    products is spread over several tasks.
    """
    popular = [r.stock_code for r in holders.orderBy(F.desc("holders"), "stock_code").limit(POPULAR).collect()]
    names = pa.array(popular, pa.string())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((len(names), len(names)), np.int32)
        for batch in batches:
            rows, places = _held(batch.column(0), names)
            for start in range(0, batch.num_rows, 4096):
                first, last = np.searchsorted(rows, [start, start + 4096])
                matrix = np.zeros((min(4096, batch.num_rows - start), len(names)), np.float32)
                matrix[rows[first:last] - start, places[first:last]] = 1
                both += (matrix.T @ matrix).astype(np.int32)
        for one in range(len(names)):
            others = one + 1 + np.flatnonzero(both[one, one + 1 :])
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int32()) for x in (np.full(len(others), one), others, both[one, others])], ["a", "b", "both"])

    numbers = F.broadcast(sets.sparkSession.createDataFrame(list(enumerate(popular)), "number int, stock_code string"))
    summed = sets.select("items").mapInArrow(count, "a int, b int, both int").groupBy("a", "b").agg(F.sum("both").alias("both"))
    one, other = (numbers.select(F.col("number").alias(x), F.col("stock_code").alias(name)) for x, name in (("a", "one"), ("b", "other")))
    pairs = summed.join(one, "a").join(other, "b").select("one", "other", "both")
    if len(popular) < POPULAR:
        return pairs

    # A struct also joins the set without a holder's name.
    sized = sets.select(F.struct("holder").alias("holder"), F.explode("items").alias("stock_code"), F.ceil(F.size("items") / PRODUCTS_A_TASK).cast("int").alias("parts"))
    sized = sized.join(holders.select("stock_code"), "stock_code", "left_semi").join(numbers, "stock_code", "left")
    rare = sized.where("number is null").select("holder", F.col("stock_code").alias("one"), F.pmod(F.hash("stock_code"), "parts").alias("part"))
    every = sized.select("holder", F.col("stock_code").alias("other"), "number", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    met = rare.join(every, ["holder", "part"]).where("number is not null or one < other")
    return pairs.unionByName(met.groupBy("one", "other").agg(F.count(F.lit(1)).alias("both")))


def _sets_counted(baskets: DataFrame, wanted: pa.Array) -> DataFrame:
    """How many baskets hold each of the ``wanted`` sets, which are of equal size: ``items`` and ``count``."""
    names = pc.unique(pc.list_flatten(wanted))
    members = np.asarray(pc.index_in(pc.list_flatten(wanted), names)).reshape(len(wanted), -1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(wanted), np.int64)
        # One bit for each basket and product, for so many baskets that they fit in memory.
        step = max(64, min(8192, 2**26 // len(names) // 64 * 64))
        for batch in batches:
            rows, places = _held(batch.column(0), names)
            for start in range(0, batch.num_rows, step):
                first, last = np.searchsorted(rows, [start, start + step])
                held = np.zeros((len(names), step), bool)
                held[places[first:last], rows[first:last] - start] = True
                bits = np.packbits(held, axis=1).view(np.uint64)
                for k in range(0, len(members), 16384):
                    part = members[k : k + 16384]
                    every = bits[part[:, 0]]
                    for column in part.T[1:]:
                        every &= bits[column]
                    counts[k : k + 16384] += np.bitwise_count(every).sum(axis=1, dtype=np.int64)
        some = np.flatnonzero(counts)
        for k in range(0, len(some), 16384):
            yield pa.RecordBatch.from_arrays([wanted.take(pa.array(some[k : k + 16384])), pa.array(counts[some[k : k + 16384]])], ["items", "count"])

    return baskets.select("items").mapInArrow(count, "items array<string>, count long").groupBy("items").agg(F.sum("count").alias("count"))


def frequent_products(clean: DataFrame, min_support: float) -> tuple[DataFrame, int]:
    """Sets of products that at least ``min_support`` of all invoices hold, with their ``count``; and the invoices.

    The limit is compared exactly: a support of 0.01 over 300 invoices means 3.
    Sets grow by one product at a time: two frequent ones that differ only in
    their last product make a larger one, which is then counted.
    """
    baskets = product_sets(clean, "invoice_no")
    total = baskets.count()
    least = max(1, math.ceil(Decimal(str(min_support)) * total))
    single = checkpoint(product_holders(baskets).where(F.col("holders") >= least))
    pairs = common_holders(baskets, single).where(F.col("both") >= least)
    found = checkpoint(pairs.select(F.array_sort(F.array("one", "other")).alias("items"), F.col("both").alias("count")))
    sets = single.select(F.array("stock_code").alias("items"), F.col("holders").alias("count")).unionByName(found)
    while not found.isEmpty():
        ends = found.select(F.expr("slice(items, 1, size(items) - 1)").alias("start"), F.element_at("items", -1).alias("end"))
        larger = ends.join(ends.withColumnRenamed("end", "next"), "start").where("end < next")
        larger = checkpoint(larger.select(F.concat("start", F.array("end", "next")).alias("items")))
        passes = math.ceil(larger.count() / SETS_A_PASS)
        if not passes:
            break
        counted = []
        for k in range(passes):
            wanted = larger.where(F.pmod(F.xxhash64("items"), F.lit(passes)) == k).toArrow().column(0).combine_chunks()
            if len(wanted):
                counted.append(checkpoint(_sets_counted(baskets, wanted).where(F.col("count") >= least)))
        found = counted[0]
        for more in counted[1:]:
            found = found.unionByName(more)
        sets = sets.unionByName(found)
    return checkpoint(sets), total


def basket_rules(clean: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Association rules: customers who buy ``antecedent`` also buy ``consequent``.

    A basket is the set of products of one invoice, repeats and quantities
    aside.  Every frequent set of two or more products, of any size, gives one
    rule for each of its products, with the ``baskets`` that hold the whole set,
    their share of all (``support``), their share of those with the antecedent
    (``confidence``), and how far that exceeds the consequent's own share
    (``lift``).
    """
    sets, total = frequent_products(clean, min_support)
    rules = sets.where(F.size("items") > 1).select("items", F.col("count").alias("baskets"), F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    before = sets.select(F.col("items").alias("antecedent"), F.col("count").alias("with_antecedent"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("count").alias("with_consequent"))
    confidence = F.col("baskets") / F.col("with_antecedent")
    return rules.join(before, "antecedent").join(single, "consequent").select(
        "antecedent",
        "consequent",
        "baskets",
        (F.col("baskets") / F.lit(total)).alias("support"),
        confidence.alias("confidence"),
        (confidence * total / F.col("with_consequent")).alias("lift"),
    )


def product_neighbours(bought: DataFrame, buyers: DataFrame, neighbours: int = 20) -> DataFrame:
    """The products whose buyers overlap most with those of each product.

    ``bought`` has the set of products of each customer, ``buyers`` the number
    of ``holders`` of each product.  Similarity is the share of common buyers
    among all buyers of the two, in millionths rounded down.
    """
    counted = common_holders(bought, buyers).join(buyers.select(F.col("stock_code").alias("one"), F.col("holders").alias("a")), "one").join(
        buyers.select(F.col("stock_code").alias("other"), F.col("holders").alias("b")), "other"
    )
    alike = counted.select("one", "other", F.expr("1000000 * both div (a + b - both)").alias("similarity")).where("similarity > 0")
    sides = F.array(*[F.struct(F.col(a).alias("stock_code"), F.col(b).alias("neighbour")) for a, b in (("one", "other"), ("other", "one"))])
    directed = alike.select(F.explode(sides).alias("pair"), "similarity").select("pair.*", "similarity")
    order = Window.partitionBy("stock_code").orderBy(F.desc("similarity"), "neighbour")
    return directed.withColumn("place", F.row_number().over(order)).where(F.col("place") <= neighbours).drop("place")


#: Every task holds the neighbours of up to so many products; beyond, customers and neighbours meet in a join.
CATALOGUE = 50_000


def _best_offers(bought: DataFrame, buyers: DataFrame, near: DataFrame, top: int) -> DataFrame:
    """Recommendations from a catalogue that fits into every task: some customers at a time against all products."""
    names = pa.array(sorted(r.stock_code for r in buyers.select("stock_code").collect()), pa.string())
    pairs = near.orderBy("stock_code", F.desc("similarity"), "neighbour").toArrow()
    one, other = (np.asarray(pc.index_in(pairs[c].combine_chunks(), names)) for c in ("stock_code", "neighbour"))
    place = np.arange(len(one)) - np.searchsorted(one, one)
    offers, similarity = (np.zeros((len(names), place.max(initial=0) + 1), t) for t in (np.int64, np.float64))
    offers[one, place], similarity[one, place] = other, np.asarray(pairs["similarity"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(names)
        step = max(1, 2**19 // max(1, n))
        for batch in batches:
            rows, products = _held(batch.column(1), names)
            for start in range(0, batch.num_rows, step):
                first, last = np.searchsorted(rows, [start, start + step])
                row, product = rows[first:last] - start, products[first:last]
                size = min(step, batch.num_rows - start)
                scores = np.bincount((row[:, None].astype(np.int64) * n + offers[product]).ravel(), similarity[product].ravel(), size * n).astype(np.int64).reshape(size, n)
                scores[row, product] = 0
                # One number for score and name: of equal scores the first name is the largest.
                keys = scores * n + np.arange(n)[::-1]
                best = np.sort(np.partition(keys, max(0, n - top), axis=1)[:, max(0, n - top) :], axis=1)[:, ::-1]
                row, position = np.nonzero(best >= n)
                found = best[row, position]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + start)), pa.array(position + 1, pa.int32()), names.take(pa.array(n - 1 - found % n)), pa.array(found // n)],
                    ["customer_id", "position", "stock_code", "score"],
                )

    return bought.select("holder", "items").mapInArrow(score, "customer_id string, position int, stock_code string, score long")


def customer_recommendations(clean: DataFrame, top: int = 10, neighbours: int = 20) -> DataFrame:
    """Up to ``top`` products for each customer that it has not bought yet.

    A product scores the sum of its similarities to the customer's products
    that have it among their closest ``neighbours``.  Ties go to the smaller
    stock code; customers without any such product have no row.
    """
    bought = product_sets(clean, "customer_id")
    buyers = product_holders(bought)
    near = checkpoint(product_neighbours(bought, buyers, neighbours))
    if buyers.count() <= CATALOGUE:
        return _best_offers(bought, buyers, near, top)
    each = bought.select(F.col("holder").alias("customer_id"), F.explode("items").alias("stock_code"))
    offered = each.join(near, "stock_code").select("customer_id", F.col("neighbour").alias("stock_code"), "similarity", F.lit(False).alias("has"))
    owned = each.select("customer_id", "stock_code", F.lit(0).cast("long").alias("similarity"), F.lit(True).alias("has"))
    scored = offered.unionByName(owned).groupBy("customer_id", "stock_code").agg(F.sum("similarity").alias("score"), F.max("has").alias("has"))
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "stock_code")
    ranked = scored.where(~F.col("has")).withColumn("position", F.row_number().over(order))
    return ranked.where(F.col("position") <= top).select("customer_id", "position", "stock_code", "score")


# Reference SQL (DuckDB).
CUSTOMER_RECOMMENDATIONS_SQL = f"""
WITH bought AS (SELECT DISTINCT customer_id, stock_code FROM ({CLEANED_LINES_SQL}) AS c WHERE NOT is_cancelled AND stock_code IS NOT NULL),
buyers AS (SELECT stock_code, count(*) AS n FROM bought GROUP BY 1),
both_of AS (SELECT a.stock_code AS p, b.stock_code AS q, count(*) AS n FROM bought a JOIN bought b USING (customer_id)
            WHERE a.stock_code <> b.stock_code GROUP BY 1, 2),
near AS (SELECT p, q, 1000000 * t.n // (x.n + y.n - t.n) AS similarity
         FROM both_of t JOIN buyers x ON x.stock_code = p JOIN buyers y ON y.stock_code = q),
closest AS (SELECT * FROM near WHERE similarity > 0 QUALIFY row_number() OVER (PARTITION BY p ORDER BY similarity DESC, q) <= 20),
scored AS (SELECT customer_id, q AS stock_code, sum(similarity)::BIGINT AS score FROM bought JOIN closest ON p = stock_code GROUP BY 1, 2)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code) AS position, stock_code, score
FROM scored ANTI JOIN bought USING (customer_id, stock_code)
QUALIFY position <= 10
"""

# Pairs only, each way round; larger sets need as many joins as they have products.
PAIR_RULES_SQL = f"""
WITH items AS (SELECT DISTINCT invoice_no, stock_code FROM ({CLEANED_LINES_SQL}) AS c WHERE NOT is_cancelled AND stock_code IS NOT NULL),
total AS (SELECT count(DISTINCT invoice_no) AS n FROM items),
single AS (SELECT stock_code, count(*) AS k FROM items GROUP BY 1),
pairs AS (SELECT a.stock_code AS p, b.stock_code AS q, count(*) AS k FROM items a JOIN items b USING (invoice_no)
          WHERE a.stock_code <> b.stock_code GROUP BY 1, 2)
SELECT [p] AS antecedent, q AS consequent, pairs.k AS baskets, pairs.k / n AS support, pairs.k / a.k AS confidence,
       (pairs.k / a.k) * n / b.k AS lift
FROM pairs, total, single a, single b WHERE a.stock_code = p AND b.stock_code = q AND 100 * pairs.k >= n
"""
