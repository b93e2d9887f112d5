"""Rule ledger: every quality rule is evaluated once per document and kept as a bit.

The ledger holds one row per document with its measurements and ``failed_rules``, a
bit mask of the rules it breaks. Policies are versioned sets of rules, that is, masks:
applying one, comparing two or asking what a rule costs (an ablation) reads only the
masks and never the texts again. All of it is built from DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.text import WORD, without, words
from panelcast.sources.io import table_path

#: Length in words of the windows in which repetition is looked for.
REPEAT_WINDOW = 8

MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_adjacent_repeats", "n_exclamations",
]


@dataclass(frozen=True)
class Rule:
    """A named condition over the measurements that a document should not meet; ``bit`` never changes once used."""

    bit: int
    name: str
    fails: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


RULES = [
    Rule(0, "too_few_words", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "symbols", "10 * n_symbols > n_words"),
    Rule(3, "stuttering", "5 * n_adjacent_repeats > n_words"),
    Rule(4, "shouting", "5 * n_exclamations > 2 * n_words"),
    Rule(5, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    Rule(6, "repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
]

#: Policies by version. A new version is a new entry; old ones stay, so that past decisions can be repeated.
POLICIES = {
    "base": ["too_few_words", "repeated_passages"],
    "2024-1": ["too_few_words", "repeated_passages", "symbols", "stuttering", "shouting", "odd_word_length"],
    "2024-1-strict": [r.name for r in RULES],
}


def policy_mask(policy: str) -> int:
    """The bit mask of a policy's rules."""
    return sum(r.mask for r in RULES if r.name in POLICIES[policy])


def _shifted(a: Column, by: int) -> Column:
    return F.slice(a, F.lit(by + 1), F.size(a))


def _joined(hashes: Column, by: int) -> Column:
    """Hash of each element together with the one ``by`` places on: doubles the words that a hash covers."""
    return F.zip_with(hashes, _shifted(hashes, by), lambda a, b: F.xxhash64(a, b))


def _repeated_at(ordered: Column) -> Column:
    """Sorted starts of the windows found twice or more, from (hash, start) in order: equal ones lie side by side."""
    twins = F.zip_with(
        ordered, _shifted(ordered, 1),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")),
    )
    return F.array_sort(F.array_distinct(F.flatten(twins)))


def _covered(starts: Column) -> Column:
    """Words covered by windows with these starts: each adds its length less what the next one covers too."""
    gains = F.zip_with(starts, _shifted(starts, 1), lambda a, b: F.least(F.lit(REPEAT_WINDOW), F.coalesce(b - a, F.lit(REPEAT_WINDOW))))
    return F.aggregate(gains, F.lit(0).cast("long"), lambda s, x: s + x)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements (all BIGINT) to each row; input columns of the same names are replaced.

    A null or blank text has no words and no lines, so all its measurements are 0.
    Repetition is judged on 64-bit hashes of eight-word windows.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    full_lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(WORD))
    helpers = ["_words", "_lines", "_one", "_two", "_four", "_windows", "_ordered", "_starts"]
    # Columns of their own, because an expression that is used twice within another is worked out twice.
    steps = {
        "_words": words(F.col(text)),
        "_lines": full_lines,
        "_one": F.transform("_words", lambda w: F.xxhash64(w)),
        "_two": _joined(F.col("_one"), 1),
        "_four": _joined(F.col("_two"), 2),
        "_windows": F.slice(_joined(F.col("_four"), 4), F.lit(1), F.greatest(F.size("_one") - (REPEAT_WINDOW - 1), F.lit(0))),
        "_ordered": F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
        "_starts": _repeated_at(F.col("_ordered")),
    }
    out = without(docs, *MEASURES, *helpers)
    for name, step in steps.items():
        out = out.withColumn(name, step)
    adjacent = F.zip_with("_one", _shifted(F.col("_one"), 1), lambda a, b: a == b)
    values = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count(t, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(_covered(F.col("_starts")), F.lit(0)),
        "n_lines": F.size("_lines"),
        "n_adjacent_repeats": F.size(F.filter(adjacent, lambda same: same)),
        "n_exclamations": F.regexp_count(t, F.lit("!")),
    }
    return out.withColumns({k: v.cast("long") for k, v in values.items()}).drop(*helpers)


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measurements plus ``failed_rules``, the bits of every rule that the document breaks."""
    bits = F.lit(0).cast("long")
    for rule in RULES:
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), F.lit(rule.mask)).otherwise(F.lit(0)).cast("long"))
    return measure(without(docs, "failed_rules"), text).withColumn("failed_rules", bits)


def passes(policy: str) -> Column:
    """Whether a ledger row breaks none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def keep(docs: DataFrame, policy: str, text: str = "text") -> DataFrame:
    """The documents that break none of the policy's rules, with their columns as they were.

    A filter on the mask alone would be pushed below the measurements, which would then
    be worked out again for each place that uses them; one on a row number is not.
    """
    whole = docs.select(F.struct("*").alias("_document"), F.col(text))
    rows = ledger(whole, text).withColumn("_row", F.monotonically_increasing_id())
    return rows.filter(passes(policy) & (F.col("_row") >= 0)).select("_document.*")


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy costs: documents that break it, and those that only it rejects.

    The ledger is first counted by mask, which leaves at most 2^rules rows whatever its
    size; the figures follow from the masks. An empty ledger gives zeros.
    """
    mask = policy_mask(policy)
    by_mask = rows.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).agg(F.count("*").alias("n"))
    used = [r for r in RULES if r.name in POLICIES[policy]]
    rule = F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(r.mask).cast("long").alias("bit")) for r in used]))
    every = rows.sparkSession.range(1).select(rule.alias("r")).select("r.*")
    hits = by_mask.select("bits", "n", rule.alias("r")).select("bits", "n", "r.*")
    counted = hits.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n"))).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))).alias("n_failed_alone"),
    )
    return every.join(counted, "rule", "left").select(
        "rule", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_failed", "n_failed_alone")]
    )


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole documents table under the current policy: measurements, the base verdict and the final one."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"),
        (passes("base") & passes("2024-1")).alias("kept"),
        "failed_rules",
    )
