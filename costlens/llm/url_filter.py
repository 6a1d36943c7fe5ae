"""Allow or block web pages by URL: explicit rules first, else a linear classifier on character n-grams."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm.common import let


class UrlRule(NamedTuple):
    """``verdict`` for a host with its subdomains and all paths that start with the given one."""

    verdict: str
    site: str

    @property
    def host(self) -> str:
        return self.site.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.site.partition("/")[2]


#: A policy table of this kind holds up to some hundred rules; it is compiled into one expression.
RULES = (
    UrlRule("allow", "com/"),
    UrlRule("block", "example.com/en/"),
    UrlRule("allow", "www.example.com/en/"),
    UrlRule("block", "net/es/"),
    UrlRule("block", "net/fr/"),
)

#: Words of sites that a corpus does without, and of ordinary ones, and the URLs they stand in: a small labelled table.
EXAMPLE_WORDS = {
    "block": "adult ads bets betting bonus casino cheap click escort jackpot loans lottery nude payday pharmacy pills poker popup porn replica slots spam torrent track viagra warez win xxx",
    "allow": "archive article blog books city college docs encyclopedia forum garden health help history journal kitchen library magazine museum music news notes paper press recipes research school science sport stories support travel university weather wiki",
}
EXAMPLE_URLS = (
    "https://www.{}.com/", "http://{}.net/en/12", "https://m.{}.org/page/3.html", "https://blog.{}-online.com/de/7", "http://my-{}.example.com/fr/258", "https://{}-x.example.net/es/94/", "https://example.org/{}/5",
)

#: Pages are blocked above this probability. Hosts unlike all examples stay near one half.
BLOCK_ABOVE = 0.7

#: URLs that the classifier is fitted on, at most about as many; hashed feature slots; sizes of n-grams.
TRAINING_URLS, FEATURES, GRAMS = 20_000, 1 << 14, (3, 4)


def with_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host`` (ASCII lower case) and ``path``; both are empty for a null URL or one without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://((?s:.*))$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumn("path", F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)).withColumn(
        "host", F.translate(host, upper, upper.lower()))


def rule_for(rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of ``site`` and ``verdict``; null if none fits."""
    chosen = F.lit(None).cast("struct<site:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.site)):
        host = F.concat(F.lit("."), F.col("host")).endswith("." + rule.host)
        fits = host & F.col("path").startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.site).alias("site"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _hashed_grams(pages: DataFrame) -> DataFrame:
    """``pages`` with ``features``: counts of hashed character n-grams of host and path, their ends marked."""

    def grams(characters: Column) -> Column:
        of_size = lambda n: F.transform(
            F.slice(characters, 1, F.greatest(F.size(characters) - n + 1, F.lit(0))),
            lambda c, i: F.concat(c, *[F.get(characters, i + k) for k in range(1, n)]))
        return F.concat(*[of_size(n) for n in GRAMS])

    marked = F.concat(F.lit("^"), F.col("host"), F.lit("|"), F.col("path"), F.lit("$"))
    with_grams = pages.withColumn("grams", let(F.split(marked, ""), grams))
    return HashingTF(numFeatures=FEATURES, inputCol="grams", outputCol="features").transform(with_grams).drop("grams")


def fit_classifier(labelled: DataFrame, training_urls: int = TRAINING_URLS) -> LogisticRegressionModel | None:
    """Logistic regression on URLs with ``host``, ``path`` and ``verdict``; null unless both verdicts occur.

    Copies of a URL count once. Each verdict's URLs are thinned by a hash to
    about half of ``training_urls``, so a rare verdict keeps all its examples.
    """
    place = F.xxhash64("host", "path")
    # Two rows at most. Counts need not be exact, as they only set how many URLs are drawn.
    sizes = {r["verdict"]: r["urls"] for r in labelled.groupBy("verdict").agg(F.approx_count_distinct(place, 0.02).alias("urls")).collect()}
    if len(sizes) < 2:
        return None
    # Both verdicts weigh the same in total, so their numbers don't tip the scale.
    share = weight = F.lit(0.0)
    for verdict, urls in sizes.items():
        drawn = min(urls, training_urls / 2)
        share = F.when(F.col("verdict") == verdict, drawn / urls).otherwise(share)
        weight = F.when(F.col("verdict") == verdict, 1.0 / drawn).otherwise(weight)
    label = F.when(F.col("verdict") == "block", 1.0).otherwise(0.0)
    urls = labelled.filter(F.shiftrightunsigned(place, 11) / float(1 << 53) < share).select("host", "path", "verdict").distinct()
    sample = _hashed_grams(urls).select("features", label.alias("label"), weight.alias("weight")).coalesce(8).persist()
    try:
        return LogisticRegression(weightCol="weight", maxIter=20, regParam=0.01, standardization=False).fit(sample)
    finally:
        sample.unpersist()


def example_urls(spark: SparkSession) -> DataFrame:
    """The labelled table that the classifier learns from by default: ``url`` and ``verdict``."""
    rows = [(url.format(word), verdict) for verdict, words in EXAMPLE_WORDS.items() for word in words.split() for url in EXAMPLE_URLS]
    return spark.createDataFrame(rows, "url string, verdict string")


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple[UrlRule, ...] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    A page gets the verdict of the longest rule that fits; the others are
    blocked when the classifier's probability exceeds ``BLOCK_ABOVE``. It is
    trained on ``labelled`` (``url``, ``verdict``), by default on
    :func:`example_urls`. Without examples of both verdicts every remaining page is allowed.
    Null URLs have an empty host and path and are allowed; repeated rows are judged alike;
    columns named like the results are replaced.
    """
    judged = with_parts(pages, url).withColumn("_rule", rule_for(rules))
    examples = with_parts(example_urls(pages.sparkSession) if labelled is None else labelled)
    model = fit_classifier(examples.select("host", "path", "verdict"))
    if model is None:
        scored = judged.withColumn("block_score", F.lit(0.0))
    else:
        model = model.setFeaturesCol("features").setProbabilityCol("_chance").setRawPredictionCol("").setPredictionCol("")
        score = F.when((F.col("host") == "") & (F.col("path") == ""), 0.0).otherwise(vector_to_array("_chance")[1])
        scored = model.transform(_hashed_grams(judged)).withColumn("block_score", score).drop("features", "_chance")
    verdict = F.coalesce("_rule.verdict", F.when(F.col("block_score") > BLOCK_ABOVE, "block").otherwise("allow"))
    return scored.withColumn("rule", F.col("_rule.site")).withColumn("verdict", verdict).drop("_rule")
