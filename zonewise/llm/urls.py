"""URL filters: prefix rules first, then a classifier on character n-grams of host and path.

Nothing but column expressions and Spark ML runs here, so URLs never leave
the JVM.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


def host_of(url: str) -> Column:
    """Lower-case host: from the first `://` to the next `/`, `?`, `#` or the end; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: str) -> Column:
    """Path after the host, up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fits(rule: Rule) -> Column:
    host = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
    return host & F.col("path").startswith(rule.path)


def matching_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits `host` and `path` as (rule, verdict), or null. Meant for short rule lists."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(str(r))):
        found = F.when(_fits(rule), F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict"))) \
            .otherwise(found)
    return found


def _grams(column: str, mark: str, sizes: tuple[int, ...]) -> Column:
    """Character n-grams of a column between end marks, told apart from other columns' by `mark`."""
    text = f"concat('^', {column}, '$')"
    parts = [f"transform(sequence(1, greatest(length({text}) - {n - 1}, 1)), i -> concat('{mark}', substr({text}, i, {n})))"
             for n in sizes]
    return F.expr(f"concat({', '.join(parts)})")


class UrlClassifier:
    """Logistic regression on hashed character n-grams of host and path."""

    def __init__(self, buckets: int = 1 << 18, sizes: tuple[int, ...] = (3, 4, 5), penalty: float = 0.01):
        self.hashing = HashingTF(numFeatures=buckets, binary=True, inputCol="_grams", outputCol="_features")
        self.sizes, self.penalty = sizes, penalty
        self.model: LogisticRegressionModel | None = None

    def _features(self, urls: DataFrame) -> DataFrame:
        grams = F.concat(_grams("host", "h", self.sizes), _grams("path", "p", self.sizes))
        return self.hashing.transform(urls.withColumn("_grams", grams)).drop("_grams")

    def fit(self, labelled: DataFrame) -> UrlClassifier:
        """Train on a small table of `url` and `blocked` (0 or 1); rows with a null label don't count."""
        rows = labelled.where("blocked is not null").select(
            host_of("url").alias("host"), path_of("url").alias("path"), F.col("blocked").cast("double").alias("label"))
        self.model = LogisticRegression(regParam=self.penalty, featuresCol="_features", predictionCol="_prediction",
                                        rawPredictionCol="_raw", probabilityCol="_probability") \
            .fit(self._features(rows))
        return self

    def score(self, urls: DataFrame) -> DataFrame:
        """Add `blocked_probability` to rows with `host` and `path`."""
        scored = self.model.transform(self._features(urls))
        return scored.withColumn("blocked_probability", vector_to_array("_probability")[1]) \
            .drop("_features", "_raw", "_probability", "_prediction")


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[Rule], id_column: str = "page_id",
               threshold: float = 0.5) -> DataFrame:
    """One row per page: id, host, path, the rule that decided (or null), verdict and the model's probability.

    Rules win over the classifier, the longest fitting one first. URLs that
    are null or have no `://` get an empty host and path, which no rule fits;
    the classifier judges them like any other. Repeated rows are judged each.
    An empty table gives an empty result. Other columns are not carried.
    """
    urls = pages.select(id_column, host_of("url").alias("host"), path_of("url").alias("path"))
    scored = UrlClassifier().fit(labelled).score(urls).withColumn("_rule", matching_rule(rules))
    by_model = F.when(F.col("blocked_probability") >= threshold, "block").otherwise("allow")
    return scored.select(id_column, "host", "path", F.col("_rule.rule").alias("rule"),
                         F.coalesce("_rule.verdict", by_model).alias("verdict"), "blocked_probability")
