"""URL filtering by a linear model over the characters of host and path.

Editors' rules decide the urls they fit. For all others, a logistic regression on hashed
character n-grams decides. It is trained on a small table of labelled urls, such as that of
:mod:`cinetally.llm.labelled_urls`. Where none is given, :func:`labels_from_rules` makes one from urls
that the rules decide; such a model knows only what tells the rules' sites apart.

Defined results for odd rows: a null url, or one without ``://``, has an empty host and path,
fits no rule and is judged by the model's base rate; without labelled urls everything is allowed;
repeated urls are judged alike; input columns named like added ones are replaced.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
AUTHORITY = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NGRAM_SIZES = (3, 4, 5)
#: Only a url that is spam with at least this probability is blocked: a lost page costs more than a bad one.
MIN_PROBABILITY = 0.7
#: Enough that n-grams of unknown words rarely share a bucket with known ones.
BUCKETS = 1 << 18
#: The most labelled urls that the model is trained on.
MAX_LABELLED = 4000


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, AUTHORITY, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, AUTHORITY, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule (``host/path``) that fits, or null.

    A rule fits its host and that host's subdomains, for paths that start with its own.
    """

    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)

    return F.coalesce(F.lit(None).cast("string"), *[F.when(fits(r), r) for r in sorted(rules, key=lambda r: (-len(r), r))])


def _ngrams(text: Column, tag: str) -> Column:
    framed = F.concat(F.lit("^"), text, F.lit("$"))

    def of_size(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.char_length(framed) - (n - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(tag), F.substring(framed, i, F.lit(n))))

    return F.concat(*map(of_size, NGRAM_SIZES))


def _features(urls: DataFrame) -> DataFrame:
    grams = F.concat(_ngrams(F.col("host"), "h:"), _ngrams(F.col("path"), "p:"))
    hashing = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="_grams", outputCol="_features")
    return hashing.transform(urls.withColumn("_grams", grams)).drop("_grams")


def labels_from_rules(urls: DataFrame, rules: Mapping[str, str], most: int = MAX_LABELLED) -> DataFrame:
    """``host, path, label`` of up to ``most`` distinct urls that a rule decides, chosen by a hash."""
    decided = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).where("rule is not null")
    blocked = F.col("rule").isin([r for r, verdict in rules.items() if verdict == BLOCK])
    return (
        decided.select("host", "path", blocked.cast("double").alias("label"))
        .distinct()
        .orderBy(F.xxhash64("host", "path"), "host", "path")
        .limit(most)
    )


def train(labelled: DataFrame) -> LogisticRegressionModel | None:
    """Fit ``label`` (1: block) on ``host`` and ``path``; None if there are no labelled urls.

    The table is small by contract, so it is kept in one partition, which makes the fit repeatable.
    """
    rows = _features(labelled).coalesce(1).cache()
    try:
        if rows.isEmpty():
            return None
        return LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.003, maxIter=30).fit(rows)
    finally:
        rows.unpersist()


def judge(
    pages: DataFrame, rules: Mapping[str, str], labelled: DataFrame | None = None, url_col: str = "url"
) -> DataFrame:
    """Add ``host, path, rule`` and ``verdict`` to pages."""
    page = F.struct("*").alias("page")
    parsed = pages.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})
    parsed = parsed.drop("rule", "verdict").select(page, "host", "path")
    model = train(labels_from_rules(parsed, rules) if labelled is None else labelled)
    ruled = parsed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    if model is None:
        learned, scored = F.lit(ALLOW), ruled
    else:
        model.setThreshold(MIN_PROBABILITY).setPredictionCol("_blocked").setProbabilityCol("").setRawPredictionCol("")
        scored = model.transform(_features(ruled))
        learned = F.when(F.col("_blocked") == 1, BLOCK).otherwise(ALLOW)
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, verdict) for r, verdict in rules.items()], F.lit(None).cast("string"))
    return scored.select("page.*", "rule", F.coalesce(by_rule, learned).alias("verdict"))
