"""Which pages matter and which go together: page ranks and frequent page sets."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.operators.joins import sized_side
from logscope.session import shared_dir

FOLLOWED = 0.85  # share of a page's score that its moves pass on
TOLERANCE = 1e-4  # greatest relative error of a score
MAX_ROUNDS = 300


def page_importance(pages: DataFrame, moves: DataFrame) -> DataFrame:
    """The score of every page: page, moves_in and score; the scores sum to 1.

    A page hands on ``FOLLOWED`` of its score in proportion to the moves that
    leave it (``moves``: source, target, n), or evenly to all pages if there
    are none; the rest comes to all pages alike.  Rounds go on until no score
    changes by more than a bound from which the remaining error follows.
    """
    shared_dir(pages.sparkSession)
    leaving = moves.groupBy(F.col("source").alias("page")).agg(F.sum("n").alias("leaving"))
    arriving = moves.groupBy(F.col("target").alias("page")).agg(F.sum("n").alias("moves_in"))
    distinct = pages.select("page").distinct()
    n = distinct.count()
    ranks = (distinct.join(leaving, "page", "left").join(arriving, "page", "left")
             .select("page", F.coalesce("moves_in", F.lit(0)).alias("moves_in"), "leaving",
                     F.lit(1 / max(n, 1)).alias("score"), F.lit(1.0).alias("change")).checkpoint())
    links = moves.checkpoint()
    enough = TOLERANCE * (1 - FOLLOWED) / FOLLOWED / 2
    for _ in range(MAX_ROUNDS):
        stuck, change = ranks.agg(F.sum(F.when(F.col("leaving").isNull(), F.col("score"))), F.max("change")).first()
        if change is None or change <= enough:
            return ranks.select("page", "moves_in", "score")
        base = (1 - FOLLOWED + FOLLOWED * (stuck or 0.0)) / n
        # Before the next round each page's share per move is known, so a popular page joins few rows.
        passed = (links.join(ranks.select(F.col("page").alias("source"), (F.col("score") / F.col("leaving")).alias("each")),
                             "source")
                  .groupBy(F.col("target").alias("page")).agg(F.sum(F.col("n") * F.col("each")).alias("got")))
        score = base + FOLLOWED * F.coalesce("got", F.lit(0.0))
        ranks = (ranks.join(passed, "page", "left")
                 .select("page", "moves_in", "leaving", score.alias("score"),
                         F.abs(score / F.col("score") - 1).alias("change")).checkpoint())
    raise RuntimeError(f"page scores still change after {MAX_ROUNDS} rounds")


def pages_seen_together(hits: DataFrame, per_thousand: int = 2) -> DataFrame:
    """Sets of two or more pages that many clients have all seen: page_set and clients.

    Takes ip_num and page.  A set counts if ``per_thousand`` of 1000 clients
    have seen it, and at least two.  Pages that fewer have seen are left out
    beforehand, so a client's list stays short even if it visits everything.
    """
    shared_dir(hits.sparkSession)
    seen = hits.select("ip_num", "page").distinct().checkpoint()
    n = seen.select("ip_num").distinct().count()
    least = max(2, -(-n * per_thousand // 1000))
    common = seen.groupBy("page").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).select("page")
    baskets = seen.join(sized_side(common), "page").groupBy("ip_num").agg(F.collect_list("page").alias("items"))
    # Half a client less: the share is turned back into a count by rounding up.
    model = FPGrowth(itemsCol="items", minSupport=min((least - 0.5) / max(baskets.count(), 1), 1.0)).fit(baskets)
    return (model.freqItemsets.where((F.size("items") > 1) & (F.col("freq") >= least))
            .select(F.array_join(F.array_sort("items"), "|").alias("page_set"), F.col("freq").alias("clients")))
