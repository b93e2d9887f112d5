"""Judges URLs by rules on host and path, and by boosted trees on their form where no rule fits.

The trees learn from the URLs that rules decide. All of it runs as DataFrame functions
and Spark's own learners.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.text import without
from panelcast.session import materialise
from panelcast.sources.io import table_path

#: About how many different URLs of each verdict the trees are fitted on at most, picked by a hash of the URL.
FITTED_ON = 25_000
#: What a URL's parts say about its verdict is learned from the URLs in other folds.
FOLDS = 5


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]

FEATURES = [
    "url_length", "host_length", "host_labels", "host_hyphens", "path_depth", "path_length", "n_parameters",
    "digit_ratio", "entropy", "has_fragment", "suffix_share", "suffix_allowed", "label_allowed", "segment_allowed",
]

#: Parts of a URL whose verdicts elsewhere are features: the host's last two labels, its first, and the path's first segment.
PARTS = {
    "suffix": "substring_index(host, '.', -2)", "label": "substring_index(host, '.', 1)", "segment": "regexp_extract(path, '^/([^/]*)', 1)",
}


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null or one without ``://``."""
    rest = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(rest(1), upper, upper.lower()), rest(2)


def apply_rules(urls: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``ruled`` (its verdict); the last two are null where no rule fits.

    Of several rules that fit, the longest decides. The list is a setting, kept in the plan.
    """
    host, path = split_url(F.col(url))
    out = without(urls, "host", "path", "rule", "ruled").withColumns({"host": host, "path": path})
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        name, verdict = F.when(fits, r.name).otherwise(name), F.when(fits, r.verdict).otherwise(verdict)
    return out.withColumns({"rule": name, "ruled": verdict})


def lexical_features(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add what the form of a URL says, from ``host``, ``path`` and the URL itself; a null counts as empty."""
    u = F.coalesce(F.col(url), F.lit(""))
    size = F.greatest(F.length(u), F.lit(1))
    counts = F.map_values(F.aggregate(
        F.split(u, ""), F.create_map().cast("map<string,int>"),
        lambda m, c: F.map_concat(F.map_filter(m, lambda k, _: k != c), F.create_map(c, F.coalesce(m[c], F.lit(0)) + 1)),
    ))
    entropy = F.aggregate(counts, F.lit(0.0), lambda s, n: s - n / size * F.log2(n / size))
    query = F.regexp_extract(u, r"\?([^#]*)", 1)
    values = {
        "url_length": F.length(u), "host_length": F.length("host"), "host_labels": F.regexp_count("host", F.lit(r"\.")) + 1,
        "host_hyphens": F.regexp_count("host", F.lit("-")), "path_depth": F.regexp_count("path", F.lit("/")),
        "path_length": F.length("path"),
        "n_parameters": F.when(query == "", 0).otherwise(F.regexp_count(query, F.lit("&")) + 1),
        "digit_ratio": F.regexp_count(u, F.lit("[0-9]")) / size, "entropy": entropy, "has_fragment": u.contains("#").cast("int"),
    }
    return urls.withColumns({k: v.cast("double") for k, v in values.items()})


def _with_verdicts_elsewhere(rows: DataFrame) -> DataFrame:
    """Add ``suffix_share`` and, for each part of a URL, the share allowed among labelled URLs of other folds that have it.

    The shares are drawn to a half, so a part that no other fold has says nothing.
    """
    n = max(rows.count(), 1)
    for part, value in PARTS.items():
        rows = rows.withColumn("_part", F.expr(value))
        here = lambda i, what: F.sum(F.when(F.col("_fold") == i, what).otherwise(0))
        counts = rows.groupBy("_part").agg(
            F.count("*").alias("_n"),
            F.array(*[here(i, F.coalesce("_label", F.lit(0.0))) for i in range(FOLDS)]).alias("_good"),
            F.array(*[here(i, F.when(F.col("_label").isNotNull(), 1).otherwise(0)) for i in range(FOLDS)]).alias("_all"),
        )
        others = lambda c: F.aggregate(c, F.lit(0.0), lambda s, x: s + x) - F.get(c, F.col("_fold"))
        rows = rows.join(counts, "_part").withColumn(f"{part}_allowed", (others("_good") + 5) / (others("_all") + 10))
        if part == "suffix":
            rows = rows.withColumn("suffix_share", F.col("_n") / n)
        rows = rows.drop("_part", "_n", "_good", "_all")
    return rows


def judge_urls(urls: DataFrame, rules: list[Rule], url: str = "url", default: str = "allow", learn_from: Column | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``allow_score``, what the trees say (0 to 1, allowed from a half on).

    Trees are fitted on like numbers of allowed and blocked URLs, about ``FITTED_ON``
    different ones each at most, among those that rules decide and for which
    ``learn_from`` is true (by default all). If they are all allowed or all blocked, or
    there are none, there is nothing to tell apart: scores are null, and URLs without a
    rule get the default verdict. Input columns named like the results are replaced.
    """
    helpers = ["_x", "_label", "_fold", "_part", "_n", "_good", "_all", "_kept"]
    learn = F.lit(True) if learn_from is None else F.coalesce(learn_from, F.lit(False))
    urls = without(urls.withColumn("_learn", learn), "verdict", "allow_score", *helpers, *FEATURES)
    ruled = F.when(F.col("_learn"), (F.col("ruled") == "allow").cast("double"))
    fold = F.pmod(F.xxhash64(F.lit("fold"), url), F.lit(FOLDS)).cast("int")
    rows = materialise(lexical_features(apply_rules(urls, rules, url), url).withColumns({"_label": ruled, "_fold": fold}), "url-features")
    kept = [c for c in urls.columns if c.lower() not in ("host", "path", "rule", "ruled", "_learn")]
    sizes = {r["_label"]: r["n"] for r in rows.filter("_label IS NOT NULL").groupBy("_label").agg(F.approx_count_distinct(url).alias("n")).collect()}
    if len(sizes) < 2:
        return rows.select(*kept, "host", "path", "rule", F.coalesce("ruled", F.lit(default)).alias("verdict"),
                           F.lit(None).cast("double").alias("allow_score"))
    full = VectorAssembler(inputCols=FEATURES, outputCol="_x").transform(_with_verdicts_elsewhere(rows))
    most = min(FITTED_ON, *sizes.values())
    share = F.when(F.col("_label") == 1.0, most / sizes[1.0]).otherwise(most / sizes[0.0])
    picked = F.pmod(F.xxhash64(F.lit("sample"), url), F.lit(1 << 20)) < share * (1 << 20)
    sample = materialise(full.filter(F.col("_label").isNotNull() & picked).dropDuplicates([url]).select("_x", "_label"), "url-sample")
    trees = GBTClassifier(
        featuresCol="_x", labelCol="_label", predictionCol="_p", maxIter=10, maxDepth=3, seed=7
    ).setProbabilityCol("_probability").setRawPredictionCol("_raw").fit(sample)
    score = vector_to_array("_probability")[1]
    learned = F.when(score >= 0.5, "allow").otherwise("block")
    return trees.transform(full).select(*kept, "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), score.alias("allow_score"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for the URL of every page of the whole table."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    return judge_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict", "allow_score")
