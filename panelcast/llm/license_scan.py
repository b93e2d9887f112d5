"""Finds licence notices in texts by ordered signatures.

A text is brought into one form: lower-case words parted by single blanks. The keywords
that it holds choose the signatures worth trying, so most texts meet none of the several
hundred patterns. Where detections overlap, priorities decide which one stays. All of it
is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.license_rules import SIGNATURES, Signature
from panelcast.llm.text import without
from panelcast.sources.io import table_path

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Runs of ASCII characters other than letters and digits part words; all other characters belong to them.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Characters that mark the first and the last word of a match. No folded text has them.
_FIRST, _LAST = "\x01", "\x02"

_DETECTION = ("first", "last", "priority", "label", "weight", "pinned")


def folded(text: Column) -> Column:
    """The words of a text in lower case (A-Z only), each with a blank on both sides; empty without words."""
    return F.regexp_replace(F.concat(F.lit(" "), F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower()), F.lit(" ")), _BETWEEN, " ")


def _rules(signatures: list[Signature]) -> Column:
    fields = lambda s: {"keyword": s.keyword, "pattern": f" ({s.pattern})(?= )", "priority": s.priority, "label": s.label,
                        "weight": s.weight, "pinned": s.pinned}
    return F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in fields(s).items()]) for s in signatures])


def _places(words: Column, mark: str, at_end: bool) -> Column:
    """Positions, from 0, of the words that carry a mark. The split has an empty word before the first."""
    marked = lambda w: w.endswith(mark) if at_end else w.startswith(mark)
    return F.filter(F.transform(words, lambda w, i: F.when(marked(w), i - 1)), lambda i: i.isNotNull())


def _matches(text: Column, rule: Column) -> Column:
    """Every match of a rule, as first and last word with the rule's verdict."""
    words = F.split(F.regexp_replace(text, rule["pattern"], F.lit(f" {_FIRST}$1{_LAST}")), " ")
    ends = F.transform(F.array(words), lambda w: F.arrays_zip(_places(w, _FIRST, False).alias("a"), _places(w, _LAST, True).alias("b")))
    return F.transform(ends[0], lambda m: F.struct(
        m["a"].alias("first"), m["b"].alias("last"), *[rule[k].alias(k) for k in _DETECTION[2:]]
    ))


def _undisputed(found: Column, reach: Column) -> Column:
    """Detections that are pinned or lie within no other of like or better priority.

    In order of start, longest first, whatever encloses a detection comes before it, by no
    more than ``reach`` places: no match is longer than the longest signature.
    """
    ordered = F.array_sort(found, lambda a, b: F.coalesce(*[
        F.nullif(F.when(x < y, -1).when(x > y, 1).otherwise(0), F.lit(0))
        for x, y in [(a["first"], b["first"]), (b["last"], a["last"]), (a["priority"], b["priority"]), (a["label"], b["label"])]
    ], F.lit(0)))
    judged = lambda d, i, all_: F.when(
        ~d["pinned"] & F.exists(
            F.slice(all_, F.greatest(i + 1 - reach, F.lit(1)), F.least(i, reach)),
            lambda e: (e["last"] >= d["last"]) & (e["priority"] <= d["priority"]),
        ), None).otherwise(d)
    kept = F.transform(F.array(ordered), lambda all_: F.transform(all_, lambda d, i: judged(d, i, all_)))[0]
    return F.filter(kept, lambda d: d.isNotNull())


def scan(docs: DataFrame, signatures: list[Signature] = SIGNATURES, text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``detections`` to each document.

    A detection has its first and last word (from 0), priority, label, weight, and whether
    it is pinned; they come in the order of the text. Null and blank texts have no words
    and an empty list. Input columns named like the results are replaced.
    """
    keywords = "|".join(sorted({s.keyword for s in signatures}))
    widest = max(s.pattern.count(" ") for s in signatures) + 1
    rules = _rules(signatures)
    t = F.col("_folded")
    # Columns of their own, because an expression that is used twice within another is worked out twice.
    steps = {
        "_folded": folded(F.col(text)),
        "_held": F.array_distinct(F.regexp_extract_all(t, F.lit(f" ({keywords})(?= )"), F.lit(1))),
        "_tried": F.when(F.size("_held") > 0, F.filter(
            rules, lambda r: F.array_contains(F.col("_held"), r["keyword"]) & F.regexp_like(t, r["pattern"])
        )),
        "_found": F.when(F.size("_tried") > 0, F.flatten(F.transform("_tried", lambda r: _matches(t, r)))),
        "_kept": F.when(F.size("_found") > 0, _undisputed(F.col("_found"), F.size("_tried") * (widest + 1))),
    }
    out = without(docs, "n_words", "detections", *steps)
    for name, step in steps.items():
        out = out.withColumn(name, step)
    n_words = F.greatest(F.length(t) - F.length(F.replace(t, F.lit(" "), F.lit(""))) - 1, F.lit(0)).cast("long")
    none = F.array().cast(out.schema["_kept"].dataType)
    return out.withColumns({"n_words": n_words, "detections": F.coalesce("_kept", none)}).drop(*steps)


def labels(detections: Column) -> Column:
    """Distinct labels in order, joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document of the whole table, and where the plain phrases among the signatures stand.

    ``score`` is the weight of the surest detection, 0 without any.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    plain = F.filter("detections", lambda d: d["pinned"])
    starts = F.transform("plain", lambda d: d["first"].cast("long"))
    return scan(docs).withColumn("plain", plain).select(
        "doc_id", "n_words", F.size("plain").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(F.col("plain")).alias("base_labels"), labels(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["weight"])), F.lit(0.0)).alias("score"),
    )
