"""URL filter: explicit host and path rules, and a trained scorer for everything else.

The scorer is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs. It covers hosts that no rule
names but that look like those in the blocked examples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = 1 << 14

#: (verdict, host, path prefix)
Rule = tuple[str, str, str]
DEFAULT_RULES: tuple[Rule, ...] = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def host_of(url: Column) -> Column:
    """Host with A-Z in lower case; empty for a null url or one without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def ngrams(host: Column, path: Column, sizes: Sequence[int] = (3, 4, 5)) -> Column:
    """Character n-grams of host and path, marked by where they come from."""

    def of(text: Column, mark: str) -> list[Column]:
        framed = F.concat(F.lit("^"), text, F.lit("$"))
        return [
            F.when(
                F.length(framed) >= n,
                F.transform(
                    F.sequence(F.lit(1), F.greatest(F.length(framed) - (n - 1), F.lit(1))),
                    lambda i, n=n: F.concat(F.lit(mark), framed.substr(i, F.lit(n))),
                ),
            ).otherwise(F.array().cast("array<string>"))
            for n in sizes
        ]

    return F.concat(*of(host, "h"), *of(path, "p"))


def train_url_scorer(labelled: DataFrame, max_rows: int = 20_000) -> PipelineModel | None:
    """Fits the scorer on ``labelled`` (url, blocked 0/1).

    At most ``max_rows`` rows are used, those with the smallest url hashes; rows
    with a null url or label are left out. Without any row there is no scorer.
    """
    rows = (
        labelled.filter(F.col("url").isNotNull() & F.col("blocked").isNotNull())
        .select("url", F.col("blocked").cast("double").alias("label"))
        .orderBy(F.xxhash64("url"), "url", "label").limit(max_rows)
        .select("label", ngrams(host_of(F.col("url")), path_of(F.col("url"))).alias("grams"))
    )
    if rows.isEmpty():
        return None
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(regParam=0.01, maxIter=60)
    return PipelineModel([hashing, regression.fit(hashing.transform(rows))])


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """struct<rule, verdict> of the longest rule that fits; null if none does.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(
    pages: DataFrame, labelled: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, threshold: float = 0.8
) -> DataFrame:
    """Verdict for every row of ``pages`` (page_id, url).

    Returns page_id, host, path, rule (null if none fits), verdict (the rule's,
    else block from a score of ``threshold``, else allow) and score, the
    scorer's probability that the url is to be blocked. A url without host and
    path is allowed unless its score says otherwise. If ``labelled`` is empty, all
    scores are 0.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    if scorer := train_url_scorer(labelled):
        parts = scorer.transform(parts.withColumn("grams", ngrams(F.col("host"), F.col("path"))))
    score = vector_to_array("probability")[1] if scorer else F.lit(0.0)
    found = matching_rule(F.col("host"), F.col("path"), rules)
    return parts.select("page_id", "host", "path", score.alias("score"), found.alias("found")).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("score") >= threshold, "block").otherwise("allow")).alias("verdict"),
        "score",
    )
