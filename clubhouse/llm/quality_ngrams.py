"""Quality rules, and a log-likelihood ratio of hashed n-grams between trusted texts and the whole corpus.

Every word and every pair of words falls into one of a fixed number of buckets.
Two multinomials are counted over them: one from trusted texts, one from all
texts. A text's score is the mean of log(trusted / corpus) over its n-grams. It
is kept if it scores no lower than all but a small share of other trusted texts,
which were not counted.

Everything is a Spark expression on the row. Only the bucket counts are
shuffled, added up in each task first.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubhouse.llm.documents import SPACES
from clubhouse.sources.club import checkpoint_root

BUCKETS = 16384
WINDOW = 5


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{SPACES}]+"), "")


def repeat_words(w: Column, window: int = WINDOW) -> Column:
    """How many words lie in windows of `window` words that occur twice or more."""
    last = F.size(w) - window
    starts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]))

    def places(ordered: Column) -> Column:
        same = lambda x, j: F.get(ordered, j)["h"] == x["h"]
        repeated = F.filter(
            ordered, lambda x, j: F.coalesce(same(x, j + 1), F.lit(False)) | (F.when(j > 0, same(x, j - 1)).otherwise(False))
        )
        return F.sort_array(F.transform(repeated, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, j: F.least(F.lit(window), F.coalesce(F.get(at, j + 1) - p, F.lit(window))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    def count(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
            _let(_let(ordered, places), covered)
        )

    return _let(hashes, count)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    return _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def buckets(w: Column, number: int = BUCKETS) -> Column:
    """The bucket of every word and of every pair of neighbours."""
    return F.concat(
        F.transform(w, lambda x: F.pmod(F.xxhash64(x), F.lit(number)).cast("int")),
        F.transform(
            F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))),
            lambda x, i: F.pmod(F.xxhash64(F.get(w, i), x), F.lit(number)).cast("int"),
        ),
    )


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def bucket_weights(docs: DataFrame, trusted: DataFrame, number: int = BUCKETS) -> list[float]:
    """log(trusted / corpus) of each bucket, with one added to every count.

    `trusted` has the doc_id of trusted documents, few enough to broadcast.
    """
    marked = docs.select("doc_id", _text().alias("text")).join(
        F.broadcast(trusted.select("doc_id").distinct().withColumn("t", F.lit(1))), "doc_id", "left"
    )
    counts = (
        marked.select(F.explode(_let(words(F.col("text")), lambda w: buckets(w, number))).alias("bucket"), "t")
        .groupBy("bucket").agg(F.count("t").alias("trusted"), F.count(F.lit(1)).alias("all"))
    )
    trusted_count, all_count = [1] * number, [1] * number
    for r in counts.collect():  # one row a bucket
        trusted_count[r.bucket] += r.trusted
        all_count[r.bucket] += r["all"]
    scale = math.log(sum(all_count) / sum(trusted_count))
    return [scale + math.log(t / a) for t, a in zip(trusted_count, all_count)]


def likelihood_ratio(w: Column, weights: list[float]) -> Column:
    """Mean weight of the n-grams of the words `w`; 0 without words."""
    table = F.split(F.lit(",".join(f"{x:.6g}" for x in weights)), ",").cast("array<double>")
    total = F.aggregate(
        buckets(w, len(weights)), F.lit(0.0), lambda total, b: total + F.get(table, b)
    )
    return F.when(F.size(w) > 0, total / (2 * F.size(w) - 1)).otherwise(0.0)


def pick_trusted(labels: DataFrame) -> DataFrame:
    """The documents labelled good (quality 1)."""
    return labels.where(F.col("quality") == 1).select("doc_id").distinct()


def split_trusted(trusted: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """The trusted documents to count, half of them but at most `most`, and all others; picked by a hash of their ids."""
    trusted = trusted.select("doc_id").distinct()
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2))
    counted = trusted.where(half == 0).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return counted, trusted.join(F.broadcast(counted), "doc_id", "left_anti")


def judge_documents(docs: DataFrame, trusted: DataFrame, lost: float = 0.01, most: int = 10_000) -> DataFrame:
    """Counts, base_failed, ratio and kept for every row of `docs` (doc_id, text).

    A text fails the base rules with fewer than 10 words or with over a fifth of
    them in repeated 5-word windows. Others are kept if their ratio is at least
    the `lost` quantile among all trusted texts that the multinomial leaves out;
    it counts half of them, at most `most`. Null text has no words. Without
    trusted documents the base rules decide alone.
    """
    checkpoint_root(docs.sparkSession)
    counted, left_out = split_trusted(trusted, most)
    weights = bucket_weights(docs, counted)
    symbols = F.regexp_count(_text(), F.lit(r"[#*$%&|<>]")).cast("long")

    def measures(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.aggregate(w, F.lit(0).cast("long"), lambda total, x: total + F.length(x)).alias("word_chars"),
            repeat_words(w).alias("n_repeat_words"),
            likelihood_ratio(w, weights).alias("ratio"),
        )

    def measured(rows: DataFrame) -> DataFrame:
        failed = (F.col("m.n_words") < 10) | (100 * F.col("m.n_repeat_words") > 20 * F.col("m.n_words"))
        return rows.select(
            F.col("doc_id").cast("long"), symbols.alias("n_symbols"), repeated_lines(_text()).alias("n_dup_lines"),
            _let(words(_text()), measures).alias("m"),
        ).withColumn("base_failed", failed)

    rows = measured(docs).checkpoint()  # numbers only, so that no text is shuffled or measured twice
    least = rows.join(left_out, "doc_id", "left_semi").agg(F.percentile(F.when(~F.col("base_failed"), F.col("m.ratio")), F.lit(lost))).first()[0]
    kept = ~F.col("base_failed") & (F.col("m.ratio") >= F.lit(float("-inf") if least is None else least))
    return rows.select(
        "doc_id", "m.n_words", "m.word_chars", "n_symbols", "n_dup_lines", "m.n_repeat_words", "base_failed",
        kept.alias("kept"), "m.ratio",
    )
