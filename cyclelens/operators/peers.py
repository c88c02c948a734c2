"""Tickers whose calendar months rise and fall alike, found without comparing every pair.

A ticker's profile is centred and scaled, so that the product of two profiles is
their correlation. Profiles are grouped into cells around centres, and a ticker
is compared only with the cells nearest to it. How many cells that takes is
measured, not assumed: a sample of tickers is compared with every profile, and
as many cells are visited as find nearly all of the sample's true peers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclelens.sources.storage import shared_dir

FIT_PROFILES = 20_000  # profiles that the centres are fitted on
TRIAL_TICKERS = 500  # tickers compared with every profile to measure the search
MOST_CELLS = 1024
BLOCK = 2000  # tickers and profiles that one task compares at a time
FOUND_SHARE = 0.97  # share of the trial's true peers that lie in the visited cells


def month_profiles(summary: DataFrame, least_observations: int = 5) -> DataFrame:
    """(ticker, shape): month means, centred and scaled to length 1, of tickers with a full record.

    Tickers with fewer than ``least_observations`` cycles in any month, or with
    twelve equal means, have no profile.
    """
    means = F.transform(F.sort_array(F.collect_list(F.struct("cycle_month", "avg_return_pct"))), lambda m: m["avg_return_pct"])
    full = summary.where(F.col("observations") >= least_observations).groupBy("ticker").agg(means.alias("means"))
    full = full.where((F.size("means") == 12) & (F.array_min("means") < F.array_max("means")))
    middle = F.aggregate("means", F.lit(0.0), lambda total, m: total + m) / 12
    centred = full.withColumn("middle", middle).withColumn("centred", F.transform("means", lambda m: m - F.col("middle")))
    length = F.sqrt(F.aggregate("centred", F.lit(0.0), lambda total, m: total + m * m))
    scaled = centred.withColumn("length", length).where((F.col("length") > 0) & (F.col("length") < float("inf")))
    return scaled.select("ticker", F.transform("centred", lambda m: m / F.col("length")).alias("shape"))


def fit_centres(shapes: np.ndarray, cells: int, passes: int = 10) -> np.ndarray:
    """Centres of at most ``cells`` groups of alike shapes, by spherical k-means."""
    centres = np.unique(shapes, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(cells, len(centres))).astype(int)]
    for _ in range(passes):
        nearest = np.argmax(shapes @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, shapes)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), centres)
    return centres


def best_matches(tickers: pd.Series, shapes: np.ndarray, others: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each of ``tickers``, the ``k`` rows of ``others`` that correlate most, as (ticker, peer, similarity, cell)."""
    likeness = shapes @ np.stack(others["peer_shape"].to_numpy()).T
    k = min(k, len(others))
    best = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
    picked = others.iloc[best.ravel()]
    return pd.DataFrame({
        "ticker": np.repeat(tickers.to_numpy(), k),
        "peer": picked["peer"].to_numpy(),
        "similarity": np.clip(np.take_along_axis(likeness, best, axis=1).ravel(), -1.0, 1.0),
        "cell": picked["cell"].to_numpy(),
    })


MATCHES = "ticker string, peer string, similarity double, cell int"


def top_matches(matches: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("ticker").orderBy(F.desc("similarity"), "peer")
    return matches.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)


def cells_to_visit(members: DataFrame, centres: np.ndarray, k: int) -> int:
    """How many of the nearest cells hold ``FOUND_SHARE`` of the ``k`` best matches of a sample of tickers."""
    trial = members.orderBy(F.xxhash64("peer", F.lit("trial")), "peer").limit(TRIAL_TICKERS).toPandas()
    shapes = np.stack(trial["peer_shape"].to_numpy())

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield best_matches(trial["peer"], shapes, batch, k)

    found = top_matches(members.mapInPandas(search, MATCHES), k).select("ticker", "cell").toPandas()
    order = np.argsort(np.argsort(-(shapes @ centres.T), axis=1, kind="stable"), axis=1)
    rows = pd.Series(range(len(trial)), index=trial["peer"])[found["ticker"]].to_numpy()
    return int(np.quantile(order[rows, found["cell"]], FOUND_SHARE, method="higher")) + 1


def nearest_shapes(members: DataFrame, seekers: DataFrame, k: int) -> DataFrame:
    """(ticker, peer, similarity, place): for every seeker its ``k`` best matches among ``members``, itself included.

    Both are (ticker, shape). Work is cut into blocks of at most about ``BLOCK``
    seekers and members of one cell, so a crowded cell spreads over many tasks.
    """
    count = members.count()
    if count == 0:
        return members.sparkSession.createDataFrame([], MATCHES + ", place int").drop("cell")
    sample = members.orderBy(F.xxhash64("ticker"), "ticker").limit(FIT_PROFILES).select("shape").toPandas()
    centres = fit_centres(np.stack(sample["shape"].to_numpy()), min(MOST_CELLS, int(np.ceil(np.sqrt(count)))))

    @F.pandas_udf("int")
    def own_cell(shapes: pd.Series) -> pd.Series:
        return pd.Series(np.argmax(np.stack(shapes.to_numpy()) @ centres.T, axis=1)) if len(shapes) else pd.Series([], dtype=int)

    members = members.select(
        F.col("ticker").alias("peer"), F.col("shape").alias("peer_shape"), own_cell("shape").alias("cell")
    ).checkpoint()
    sizes = np.zeros(len(centres), dtype=int)
    for row in members.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]
    least = cells_to_visit(members, centres, k)

    @F.pandas_udf("array<int>")
    def visited_cells(shapes: pd.Series) -> pd.Series:
        if not len(shapes):
            return pd.Series([], dtype=object)
        order = np.argsort(-(np.stack(shapes.to_numpy()) @ centres.T), axis=1, kind="stable")
        short = (np.cumsum(sizes[order], axis=1) < k).sum(axis=1) + 1  # go on until k members are seen
        return pd.Series([row[: max(least, more)] for row, more in zip(order, short)])

    visits = seekers.withColumn("cell", F.explode(visited_cells("shape"))).where(F.lit(sizes.tolist())[F.col("cell")] > 0).checkpoint()
    visitors = np.zeros(len(centres), dtype=int)
    for row in visits.groupBy("cell").count().collect():
        visitors[row["cell"]] = row["count"]

    def spread(side: DataFrame, own: str, own_counts: np.ndarray, other: str, other_counts: np.ndarray) -> DataFrame:
        """Give each row one part of its own side, and a copy for each part of the other side."""
        parts, copies = (F.lit((1 + counts // BLOCK).tolist())[F.col("cell")] for counts in (own_counts, other_counts))
        return side.withColumn(own, F.pmod(F.xxhash64(side.columns[0]), parts).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), copies - 1))
        )

    def compare(seeking: pd.DataFrame, present: pd.DataFrame) -> pd.DataFrame:
        if seeking.empty or present.empty:
            return pd.DataFrame({"ticker": [], "peer": [], "similarity": [], "cell": []})
        return best_matches(seeking["ticker"], np.stack(seeking["shape"].to_numpy()), present, k)

    block = ["cell", "visitor_part", "member_part"]
    matches = (
        spread(visits, "visitor_part", visitors, "member_part", sizes).groupBy(*block)
        .cogroup(spread(members, "member_part", sizes, "visitor_part", visitors).groupBy(*block))
        .applyInPandas(compare, MATCHES)
    )
    return top_matches(matches, k).drop("cell")


def seasonal_peers(profiles: DataFrame, k: int = 10) -> DataFrame:
    """For every ticker of ``profiles(ticker, shape)``, the ``k`` others whose months correlate most, or all if fewer.

    Each similarity is the exact correlation of its pair. Tickers with the very
    same profile share one search, and ``k + 1`` of them are enough to be found,
    so many copies of one series cost no more than a few.
    """
    shared_dir(profiles.sparkSession)
    profiles = profiles.checkpoint()
    alike = Window.partitionBy("shape").orderBy("ticker")
    members = profiles.withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= k + 1).checkpoint()
    seekers = members.where("copy = 1").drop("copy")
    found = nearest_shapes(members.drop("copy"), seekers, k + 1).groupBy("ticker").agg(
        F.sort_array(F.collect_list(F.struct("place", "peer", "similarity"))).alias("matches")
    )
    matches = seekers.join(found, "ticker").select("shape", "matches")
    others = F.slice(F.filter("matches", lambda m: m["peer"] != F.col("ticker")), 1, k)
    return profiles.join(matches, "shape").select("ticker", F.posexplode(others).alias("before", "match")).select(
        "ticker", (F.col("before") + 1).alias("rank"), "match.peer", "match.similarity"
    )
