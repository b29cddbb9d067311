"""Judges web addresses by rules and, where none fits, by their spelling.

A rule is a host and the beginning of a path, such as ``example.com/de/``. It
fits its host and all subdomains; the longest fitting rule decides.

All other addresses are compared with those that the rules allow and block. One
Markov model of characters is learned from either kind: a character's
probability given the four before it is smoothed with its probability given
three, and so on down to its frequency. An address passes when the difference
of its two log-likelihoods, divided by its length, reaches a cut that parts
held-out addresses of both kinds best.

The difference is a plain sum of weights over all runs of up to LONGEST
characters in an address. The weights are a bounded table that every task holds,
and addresses are spread by row, so one that occurs very often does no harm.

NULL addresses and those without ``://`` have an empty host and path. Without
any known sequence the difference is 0; without rules of both kinds to learn
from, the cut is 0. Repeated rows are judged one by one, and additional columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.text import let, read_table, windows
from paylens.sources.workspace import checkpoint_dir

ALLOW, BLOCK = "allow", "block"
RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}

LONGEST = 5
PRIOR = 2.0
TRAINING_ADDRESSES = 200_000
MOST_RUNS = 500_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of an address; both empty for NULL and without ``://``."""
    url = F.coalesce(url, F.lit(""))
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, or NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule), rule)):
        domain, slash, start = rule.partition("/")
        inside = (host == domain) | F.endswith(host, F.lit(f".{domain}"))
        found = F.when(inside & F.startswith(path, F.lit(slash + start)), rule).otherwise(found)
    return found


def _sequences(address: Column) -> Column:
    """Hashes of all runs of 1, 2, ... LONGEST characters, one array each; marks stand for begin and end."""
    characters = F.split(F.concat(F.lit("\x02"), address, F.lit("\x03")), "")
    return let(characters, lambda c: F.array(*(windows(c, length) for length in range(1, LONGEST + 1))))


def _step(sequences: Column, length: int) -> Column:
    """Each run of ``length`` characters with its context (all but the last one) and its shorter form (all but the first)."""
    if length == 1:
        nothing = F.lit(0).cast("bigint")
        steps = F.transform(sequences[0], lambda run: F.struct(F.lit(1), run, nothing, nothing))
    else:
        steps = let(
            sequences[length - 2],
            lambda shorter: F.transform(
                sequences[length - 1],
                lambda run, place: F.struct(F.lit(length), run, shorter[place], shorter[place + 1]),
            ),
        )
    return steps.cast("array<struct<length: int, run: bigint, context: bigint, shorter: bigint>>")


def learn_weights(addresses: DataFrame, most_runs: int = MOST_RUNS) -> tuple[DataFrame, float]:
    """Weights (run, weight) of the character runs in ``addresses`` (address, accepted), and one for any character.

    Added up over an address they give the difference of its log-likelihoods.
    A run's weight holds what its last character adds beyond what the shorter
    form says, and what any character after the run adds if that was never seen
    there. Only the ``most_runs`` most frequent runs are kept.
    """
    runs = addresses.select("accepted", _sequences(F.col("address")).alias("s"))
    counts = (
        runs.select("accepted", F.inline(F.concat(*(_step(F.col("s"), 1 + k) for k in range(LONGEST)))))
        .groupBy("length", "run", "context", "shorter")
        .agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad"))
        .checkpoint()
    )
    after = counts.groupBy(F.col("length").alias("of"), "context").agg(
        F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad")
    )
    after = after.withColumn("unseen", F.log((F.col("all_bad") + PRIOR) / (F.col("all_good") + PRIOR))).checkpoint()
    characters = counts.filter("length = 1").count() + 1
    even = F.lit(1 / characters)
    base = None
    levels = []
    for length in range(1, LONGEST + 1):
        level = counts.filter(F.col("length") == length).join(after.filter(F.col("of") == length), "context")
        level = level.join(base, "shorter") if base else level.select("*", even.alias("base_good"), even.alias("base_bad"))
        for kind in ("good", "bad"):
            share = (F.col(kind) + PRIOR * F.col(f"base_{kind}")) / (F.col(f"all_{kind}") + PRIOR)
            level = level.withColumn(f"share_{kind}", share)
        base = level.select(
            F.col("run").alias("shorter"), F.col("share_good").alias("base_good"), F.col("share_bad").alias("base_bad")
        )
        gain = F.log(F.col("share_good") * F.col("base_bad") / F.col("share_bad") / F.col("base_good"))
        levels.append(level.select("run", (gain - F.col("unseen")).alias("own"), (F.col("good") + F.col("bad")).alias("n")))
    weights = (
        reduce(DataFrame.unionByName, levels)
        .join(after.filter("of > 1").select(F.col("context").alias("run"), "unseen"), "run", "left")
        .select("run", (F.col("own") + F.coalesce("unseen", F.lit(0.0))).alias("weight"), "n")
        .orderBy(F.desc("n"), "run")
        .limit(most_runs)
    )
    any_character = after.filter("of = 1").first()
    return weights.select("run", "weight").checkpoint(), any_character.unseen if any_character else 0.0


def score_addresses(rows: DataFrame, weights: DataFrame, any_character: float) -> DataFrame:
    """``rows`` with a ``score``: log-likelihood of ``address`` if accepted less that if rejected, per character."""
    spread = rows.withColumn("row", F.monotonically_increasing_id()).repartition("row")
    runs = spread.withColumn("run", F.explode_outer(F.flatten(_sequences(F.col("address")))))
    total = runs.join(F.broadcast(weights), "run", "left").groupBy("row", *rows.columns).agg(F.sum("weight").alias("sum"))
    score = F.coalesce("sum", F.lit(0.0)) / (F.length("address") + 2) + any_character
    return total.select(*rows.columns, score.alias("score"))


def best_cut(scored: DataFrame) -> float:
    """The score from which on accepting makes the smallest sum of both kinds' error rates; 0 if a kind is missing."""
    steps = scored.groupBy(F.floor(F.col("score") * 100).alias("step")).agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")
    )
    rows = sorted(steps.collect())
    good, bad = sum(row.good for row in rows), sum(row.bad for row in rows)
    if not good or not bad:
        return 0.0
    lost, kept, before = 0, bad, rows[0].step
    choices = []
    for row in rows:
        # Of equally good cuts the one in the widest gap between scores.
        choices.append((lost / good + kept / bad, before - row.step, (before + row.step) / 200))
        lost, kept, before = lost + row.good, kept - row.bad, row.step
    return min(choices)[2]


def judge_urls(pages: DataFrame, rules: Mapping[str, str], training_addresses: int = TRAINING_ADDRESSES) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) of every row of ``pages`` (page_id, url).

    The models learn from about ``training_addresses`` of the addresses that
    rules decide, or from all if there are no more.
    """
    checkpoint_dir(pages.sparkSession)
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.when(F.col("rule").isin([rule for rule, verdict in rules.items() if verdict == ALLOW]), ALLOW).when(
        F.col("rule").isNotNull(), BLOCK
    )
    known = parts.filter("rule IS NOT NULL").select(F.concat("host", "path").alias("address"), (by_rule == ALLOW).alias("accepted"))
    chosen = F.pmod(F.xxhash64("address"), F.lit(max(known.count(), 1))) < training_addresses
    known = known.filter(chosen).distinct().checkpoint()
    held_out = F.pmod(F.xxhash64(F.lit("held out"), "address"), F.lit(5)) == 0
    model = learn_weights(known.filter(~held_out))
    cut = best_cut(score_addresses(known.filter(held_out), *model))
    open_ = F.when(F.col("rule").isNull(), F.concat("host", "path"))
    verdict = F.coalesce(by_rule, F.when(F.col("score") >= cut, ALLOW).otherwise(BLOCK))
    judged = score_addresses(parts.withColumn("address", open_), *model)
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_urls(read_table(spark, folder, "pages"), RULES)
