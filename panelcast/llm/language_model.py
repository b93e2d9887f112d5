"""A log-bilinear language model: trained by noise-contrastive estimation, read off as exact token probabilities.

Word counts cover the whole training corpus. They put every word into one of 256 classes:
frequent words are classes of their own, the others share one by how often they occur and
how they end. The neural part predicts the class of a token from the classes of the two
before it. Within the classes, a number of words that grows with the vocabulary have
vectors of their own, in groups of about equal size: the same context predicts the group, then the word. The
other words of a class have their share of its counts. Words never seen in
training are one more type, whose share is estimated from words seen once and twice. So
the probabilities of all types sum to one after any context.

Training visits every training token: one shard of documents gives a start, all shards
refine it side by side, and their weights are averaged by tokens.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.shards import SHARD_BYTES, binary, in_shards, pack, ranges, unpack
from panelcast.llm.text import LOWER_ASCII, without
from panelcast.session import materialise
from panelcast.sources.io import table_path

CLASSES = 256
#: Counts from which the classes of less frequent words begin, and the number of classes for word endings in each.
BANDS = (1, 2, 4, 16, 256)
ENDINGS = 16
FREQUENT = CLASSES - len(BANDS) * ENDINGS
START = CLASSES
DIMENSIONS = 24
NOISE = 24
BATCH = 2048
#: What Adagrad's sums of squares begin with for word vectors: rare words then move little.
SQUARES = 0.1
#: Spread of the random part of the contexts that word vectors see.
APART = 0.3
#: So many words for each square root of a type have vectors of their own.
OWN_WORDS = 32
END = b"\n"


def tokens(text: bytes | None) -> list[bytes]:
    """Lower-cased words, then one end."""
    found = (text or b"").translate(LOWER_ASCII).split()
    found.append(END)
    return found


def token_hash(token: bytes) -> int:
    """64 bits that stand for a token; the last four are a hash of its ending."""
    return xxhash.xxh64_intdigest(token) & ~(ENDINGS - 1) | xxhash.xxh32_intdigest(token[-2:]) % ENDINGS


@dataclass
class Shard:
    """Documents as positions in the sorted hashes of the shard's different tokens."""

    hashes: np.ndarray
    ids: np.ndarray
    ends: np.ndarray
    training: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, text: str) -> "Shard":
        texts = [tokens(t) for t in binary(table.column(text))]
        places: dict[bytes, int] = {}
        flat = np.array([places.setdefault(w, len(places)) for t in texts for w in t], np.int64)
        hashes, order = np.unique(np.fromiter(map(token_hash, places), np.uint64, len(places)), return_inverse=True)
        ends = np.cumsum([len(t) for t in texts])
        return cls(hashes, order[flat], ends, cls._repeated(table, ends))

    @classmethod
    def stored(cls, table: pa.Table) -> "Shard":
        """The shard as ``_tokenise`` stored it, its rows in the order of ``_at``."""
        ends = np.cumsum(table.column("_size").to_numpy())
        planes = np.frombuffer(zstandard.decompress(table.column("_ids")[0].as_py()), np.uint8).reshape(4, -1)
        ids = np.ascontiguousarray(planes.T).view(np.uint32).ravel().astype(np.int64)
        return cls(np.concatenate([unpack(p) for p in table.column("_hashes")[0].as_py()]), ids, ends, cls._repeated(table, ends))

    @staticmethod
    def _repeated(table: pa.Table, ends: np.ndarray) -> np.ndarray:
        return np.repeat(table.column("training").to_numpy(), np.diff(np.r_[0, ends])).astype(bool)

    def contexts(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Class of each token, of the one before it and of the one before that, within its document."""
        target = classes[self.ids]
        starts = np.r_[0, self.ends[:-1]]
        one, two = np.r_[START, target[:-1]], np.r_[START, START, target[:-2]][: len(target)]
        one[starts] = two[starts] = START
        second = starts + 1
        two[second[second < self.ends]] = START
        return target, one, two


#: Columns of a shard that has been cut into tokens.
_STORED = ("_at", "_size", "_ids", "_hashes")
_ASKED = "array<struct<part: int, hashes: binary, counts: binary>>"
_ASKED_ARROW = pa.list_(pa.struct([("part", pa.int32()), ("hashes", pa.binary()), ("counts", pa.binary())]))


def _tokenise(text: str, n_ranges: int):
    """Replace the texts of a shard by token numbers, like bytes side by side and compressed, in its first row.

    That row also holds the shard's different tokens by hash range, each with its count in
    training documents.
    """

    def tokenise(table: pa.Table) -> pa.Table:
        s = Shard.of(table, text)
        counts = np.bincount(s.ids[s.training], minlength=len(s.hashes)).astype(np.uint32)
        asked = [{"part": k, "hashes": pack(s.hashes[a:b]), "counts": counts[a:b].tobytes()} for k, a, b in ranges(s.hashes, n_ranges)]
        ids = zstandard.compress(s.ids.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes())
        first = lambda value, kind: pa.array([value] + [None] * (table.num_rows - 1), kind)
        out = table.drop_columns([text])
        for name, column in (
            ("_at", pa.array(range(table.num_rows), pa.int32())), ("_size", pa.array(np.diff(np.r_[0, s.ends]), pa.int32())),
            ("_ids", first(ids, pa.binary())), ("_asked", first(asked, _ASKED_ARROW)),
        ):
            out = out.append_column(name, column)
        return out

    return tokenise


def _band(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(np.array(BANDS), counts, side="right") - 1


def _own_words(n_types: int) -> int:
    return FREQUENT + int(OWN_WORDS * n_types**0.5)


def _total(part: pa.Table, n_ranges: int) -> pa.Table:
    """Answer each shard with corpus-wide counts; one more row (shard -1) sums up the range itself."""
    sent = [unpack(h) for h in part.column("hashes").to_pylist()]
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in part.column("counts").to_pylist()])
    hashes, where = np.unique(np.concatenate(sent), return_inverse=True)
    totals = np.bincount(where, counts, len(hashes)).astype(np.int64)
    answers = [x.tobytes() for x in np.split(totals[where], np.cumsum([len(h) for h in sent])[:-1])]
    seen = totals > 0
    held, ending = totals[seen], (hashes[seen] % np.uint64(ENDINGS)).astype(np.int64)
    group = _band(held) * ENDINGS + ending
    size = len(BANDS) * ENDINGS
    # Twice a range's even share of the most frequent words.
    top = np.argsort(-held, kind="stable")[: FREQUENT + 2 * _own_words(len(held) * n_ranges) // n_ranges]
    summary = {
        "words": np.bincount(group, held, size).astype(np.int64).tolist(),
        "types": np.bincount(group, minlength=size).tolist(),
        "twice": int((held == 2).sum()),
        "top": [{"hash": int(h), "count": int(c)} for h, c in zip(hashes[seen][top].view(np.int64), held[top])],
    }
    return pa.table({
        "shard": pa.array([*part.column("shard").to_pylist(), -1], pa.int32()),
        "part": pa.array([part.column("part")[0].as_py()] * (len(sent) + 1), pa.int32()),
        "counts": pa.array([*answers, b""], pa.binary()),
        "summary": pa.array([None] * len(sent) + [summary], _SUMMARY_ARROW),
    })


_SUMMARY = "struct<words: array<bigint>, types: array<bigint>, twice: bigint, top: array<struct<hash: bigint, count: bigint>>>"
_SUMMARY_ARROW = pa.struct([
    ("words", pa.list_(pa.int64())), ("types", pa.list_(pa.int64())), ("twice", pa.int64()),
    ("top", pa.list_(pa.struct([("hash", pa.int64()), ("count", pa.int64())]))),
])


@dataclass
class WordTree:
    """Words with vectors of their own: classes split into groups, and groups into words.

    The branches of a node lie side by side. The first nodes are the classes of less frequent
    words; the last branch of each is for all its words without a vector.
    """

    hashes: np.ndarray
    branches: np.ndarray
    starts: np.ndarray
    parents: np.ndarray
    bias: np.ndarray
    rest: np.ndarray
    rest_words: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, counts: np.ndarray, class_words: np.ndarray) -> "WordTree":
        """From the words, the most frequent first, and the number of tokens in each class."""
        group = _band(counts) * ENDINGS + (hashes % np.uint64(ENDINGS)).astype(np.int64)
        rest_words = class_words - np.bincount(group, counts, len(class_words)).astype(np.int64)
        rest, tops, lower, placed = np.full(len(class_words), -1), [], [], []
        n = 0
        for c in range(len(class_words)):
            words = np.flatnonzero(group == c)
            sets = np.array_split(words, int(np.ceil(len(words) ** 0.5))) if len(words) else []
            tops.append(np.array([counts[x].sum() for x in sets] + [rest_words[c]] * bool(sets), float))
            placed += [(n + i, x) for i, x in enumerate(sets)]
            n += len(tops[-1])
            rest[c] = n - 1 if sets else -1
        lower = [counts[x].astype(float) for _, x in placed]
        nodes = tops + lower
        sizes = np.array([len(x) for x in nodes])
        bias = np.concatenate([np.log(np.maximum(x, 1e-9) / max(x.sum(), 1e-9)) for x in nodes])
        branches = np.empty((2, len(hashes)), np.int64)
        for (up, x), start in zip(placed, n + np.cumsum([0, *map(len, lower)])):
            branches[0, x], branches[1, x] = up, start + np.arange(len(x))
        order = np.argsort(hashes)
        return cls(hashes[order], branches[:, order], np.r_[0, np.cumsum(sizes)], np.repeat(np.arange(len(nodes)), sizes),
                   bias.astype(np.float32), rest, rest_words)

    def steps(self, hashes: np.ndarray, group: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The two branches that lead to each word, -1 for none; and the tokens of all words that end there without a vector."""
        out = np.stack([self.rest[group], np.full(len(hashes), -1)])
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            own = self.hashes[at] == hashes
            out[:, own] = self.branches[:, at[own]]
        return out, self.rest_words[group]

    def decisions(self, steps: np.ndarray, rows: np.ndarray):
        """For each node that the steps of these rows pass: its number, the rows, and the branches they take."""
        taken = steps[:, rows]
        level, at = np.nonzero(taken >= 0)
        branch = taken[level, at]
        node = self.parents[branch]
        order = np.argsort(node.astype(np.uint16) if len(self.starts) < 1 << 16 else node, kind="stable")
        ends = np.cumsum(np.bincount(node, minlength=len(self.starts) - 1))
        where, branch = rows[at[order]], branch[order]
        for k in np.flatnonzero(np.diff(ends, prepend=0)):
            part = slice(ends[k - 1] if k else 0, ends[k])
            yield k, where[part], branch[part] - self.starts[k]


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(1, keepdims=True)
    logits -= np.log(np.exp(logits).sum(1, keepdims=True))
    return logits


class WordVectors:
    """A vector and a bias for each branch of the tree; the context vectors are given and stay as they are.

    A fixed random part keeps contexts apart that the class model has no reason to tell apart.
    """

    def __init__(self, tree: WordTree, context: "LogBilinear", weights: np.ndarray | None = None) -> None:
        self.tree = tree
        apart = np.random.default_rng(11).normal(0, APART, (2, CLASSES + 1, DIMENSIONS)).astype(np.float32)
        self.one, self.two = context.one + apart[0], context.two + apart[1]
        start = np.c_[np.zeros((len(tree.bias), DIMENSIONS), np.float32), tree.bias]
        self.weights = start if weights is None else weights

    def _given(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        return np.c_[self.one[one] + self.two[two], np.ones(len(one), np.float32)]

    def train(self, steps: np.ndarray, one: np.ndarray, two: np.ndarray, rows: np.ndarray, rate: float = 0.1) -> np.ndarray:
        """One pass of Adagrad steps on the exact probabilities; returns how many tokens passed each branch's node."""
        passed = np.zeros(len(self.tree.starts) - 1, np.float32)
        for k, where, branch in self.tree.decisions(steps, np.random.default_rng(len(rows)).permutation(rows)):
            passed[k] = len(where)
            w = self.weights[self.tree.starts[k] : self.tree.starts[k + 1]]
            if len(w) < 2:
                continue
            squares = np.full_like(w, SQUARES)
            for i in range(0, len(where), BATCH // 4):
                x, b = self._given(one[where[i : i + BATCH // 4]], two[where[i : i + BATCH // 4]]), branch[i : i + BATCH // 4]
                error = -np.exp(_log_softmax(x @ w.T))
                error[np.arange(len(b)), b] += 1
                g = error.T @ x / np.float32(len(b) ** 0.5)
                squares += g * g
                w += rate * g / np.sqrt(squares)
        return passed[self.tree.parents]

    def scores(self, steps: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """log10 probability of each token's steps after its context."""
        out = np.zeros(len(one))
        for k, where, branch in self.tree.decisions(steps, np.arange(len(one))):
            w = self.weights[self.tree.starts[k] : self.tree.starts[k + 1]]
            for i in range(0, len(where) if len(w) > 1 else 0, BATCH):
                at, b = where[i : i + BATCH], branch[i : i + BATCH]
                out[at] += _log_softmax(self._given(one[at], two[at]) @ w.T)[np.arange(len(b)), b]
        return out / np.log(10)


@dataclass
class Vocabulary:
    """What the whole corpus says about its words, in a size that grows with the root of their number."""

    n_tokens: int
    n_types: int
    top: np.ndarray
    class_words: np.ndarray
    unseen_share: float
    tree: "WordTree"

    @classmethod
    def of(cls, answers: DataFrame) -> "Vocabulary":
        own = answers.filter("shard = -1").select("summary.*")
        size = len(BANDS) * ENDINGS
        sums = own.agg(
            F.sum("twice").alias("twice"),
            *[F.sum(F.col(c)[i]).alias(f"{c}{i}") for c in ("words", "types") for i in range(size)],
        ).first()
        words = np.array([sums[f"words{i}"] or 0 for i in range(size)], np.int64)
        types = np.array([sums[f"types{i}"] or 0 for i in range(size)], np.int64)
        n_tokens, n_types, once = int(words.sum()), int(types.sum()), int(types[:ENDINGS].sum())
        top = own.select(F.explode("top").alias("t")).select("t.*").orderBy(F.desc("count"), "hash").limit(_own_words(n_types)).toArrow()
        hashes, counts = top.column("hash").to_numpy().view(np.uint64), top.column("count").to_numpy()
        # Words seen once have no context to learn from.
        others = slice(FREQUENT, max(FREQUENT, int((counts > 1).sum())))
        tree_hashes, tree_counts = hashes[others], counts[others]
        hashes, counts = hashes[:FREQUENT], counts[:FREQUENT]
        if len(hashes):
            np.subtract.at(words, _band(counts) * ENDINGS + (hashes % np.uint64(ENDINGS)).astype(np.int64), counts)
        # Of the next tokens that training saw at most once, this share will be new ones.
        unseen = (once + 1) / (once + 2 * (sums["twice"] or 0) + 2)
        frequent = np.zeros(FREQUENT, np.int64)
        frequent[: len(counts)] = counts
        order = np.argsort(hashes)
        return cls(n_tokens, n_types, np.stack([hashes[order], order.astype(np.uint64)]), np.r_[frequent, words], unseen,
                   WordTree.of(tree_hashes, tree_counts, words))

    def classes(self, hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's class, its two steps in the tree of words, and the log10 of its share in where they lead."""
        group = np.maximum(_band(counts), 0) * ENDINGS + (hashes % np.uint64(ENDINGS)).astype(np.int64)
        steps, rest = self.tree.steps(hashes, group, counts)
        share = np.where(steps[1] >= 0, 1.0, counts / np.maximum(rest, 1))
        once = group < ENDINGS
        share[once] *= 1 - self.unseen_share
        # Unseen words are one type; the endings of those seen once tell how it splits over their classes.
        share[counts == 0] = self.unseen_share
        out = FREQUENT + group
        if self.top.shape[1]:
            at = np.minimum(np.searchsorted(self.top[0], hashes), self.top.shape[1] - 1)
            frequent = self.top[0][at] == hashes
            out[frequent], share[frequent] = self.top[1][at][frequent].astype(np.int64), 1.0
            steps[:, frequent] = -1
        return out, steps, np.log10(np.clip(share, 1e-300, 1.0))


def _summed(groups: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sum of the rows of each group."""
    width = rows.shape[1]
    cells = groups[:, None] * width + np.arange(width)
    return np.bincount(cells.ravel(), rows.ravel(), n * width).reshape(n, width).astype(np.float32)


class LogBilinear:
    """Context vectors for the two classes before a token, and a vector and a bias for each class to predict."""

    def __init__(self, weights: list[np.ndarray]) -> None:
        self.one, self.two, self.out, self.bias = weights

    @classmethod
    def start(cls, noise: np.ndarray) -> "LogBilinear":
        rng = np.random.default_rng(7)
        shapes = [(CLASSES + 1, DIMENSIONS)] * 2 + [(CLASSES, DIMENSIONS)]
        return cls([rng.normal(0, 0.1, s).astype(np.float32) for s in shapes] + [np.log(noise).astype(np.float32)])

    def packed(self) -> bytes:
        return np.concatenate([w.ravel() for w in (self.one, self.two, self.out, self.bias)]).tobytes()

    @classmethod
    def unpacked(cls, packed: bytes) -> "LogBilinear":
        flat, n = np.frombuffer(packed, np.float32).copy(), (CLASSES + 1) * DIMENSIONS
        one, two, out, bias = np.split(flat, [n, 2 * n, 2 * n + CLASSES * DIMENSIONS])
        return cls([one.reshape(-1, DIMENSIONS), two.reshape(-1, DIMENSIONS), out.reshape(-1, DIMENSIONS), bias])

    def train(self, target: np.ndarray, one: np.ndarray, two: np.ndarray, noise: np.ndarray, rate: float = 0.1) -> None:
        """One pass of noise-contrastive estimation with Adagrad steps.

        Each batch tells its true classes from ``NOISE`` classes drawn from the noise
        distribution; no sum over all classes is needed.
        """
        rng = np.random.default_rng(len(target))
        log_noise = np.log(NOISE * noise).astype(np.float32)
        weights = [self.one, self.two, self.out, self.bias]
        squares = [np.full_like(w, 1e-2) for w in weights]
        order = rng.permutation(len(target))
        for i in range(0, len(order), BATCH):
            rows = order[i : i + BATCH]
            t, a, b = target[rows], one[rows], two[rows]
            drawn = rng.choice(CLASSES, NOISE, p=noise)
            context = self.one[a] + self.two[b]
            true = np.einsum("ij,ij->i", context, self.out[t]) + self.bias[t] - log_noise[t]
            false = context @ self.out[drawn].T + self.bias[drawn] - log_noise[drawn]
            up = 1 / (1 + np.exp(np.clip(true, -30, 30))) / len(rows)
            down = -1 / (1 + np.exp(-np.clip(false, -30, 30))) / len(rows)
            to_context = up[:, None] * self.out[t] + down @ self.out[drawn]
            both = np.r_[t, drawn]
            steps = [
                _summed(a, to_context, CLASSES + 1), _summed(b, to_context, CLASSES + 1),
                _summed(both, np.r_[up[:, None] * context, down.T @ context], CLASSES),
                np.bincount(both, np.r_[up, down.sum(0)], CLASSES).astype(np.float32),
            ]
            for w, s, g in zip(weights, squares, steps):
                s += g * g * len(rows)
                w += rate * g * np.sqrt(len(rows)) / np.sqrt(s)

    def table(self) -> np.ndarray:
        """log10 P(class) after every pair of classes, normalised: one matrix product for each class two before."""
        out = np.empty((CLASSES + 1, CLASSES + 1, CLASSES), np.float32)
        for two in range(CLASSES + 1):
            logits = (self.one + self.two[two]) @ self.out.T + self.bias
            logits -= logits.max(1, keepdims=True)
            out[two] = (logits - np.log(np.exp(logits).sum(1, keepdims=True))) / np.log(10)
        return out


@lru_cache(maxsize=1)
def _class_table(weights: bytes) -> np.ndarray:
    """The table of a model, worked out once in each worker process."""
    return LogBilinear.unpacked(weights).table()


def _answered(answers: pa.Table) -> np.ndarray:
    counts = answers.sort_by("part").column("counts").to_pylist()
    return np.concatenate([np.empty(0, np.int64), *(np.frombuffer(c, np.int64) for c in counts)])


_MODELS = "n double, weights binary, branches binary, passed binary, vectors binary"


def _model(n: float, weights: bytes, passed: np.ndarray, vectors: np.ndarray) -> pa.Table:
    """One row: the class model, and the vectors of those branches whose node some tokens passed, in half precision."""
    seen = np.flatnonzero(passed).astype(np.int32)
    row = {"weights": weights, "branches": seen.tobytes(), "passed": passed[seen].astype(np.float32).tobytes(),
           "vectors": vectors[seen].astype(np.float16).tobytes()}
    return pa.table({"n": pa.array([n])} | {k: pa.array([v], pa.binary()) for k, v in row.items()})


def _refine(vocabulary: Vocabulary, noise: np.ndarray, start: bytes, with_words: bool):
    """Train on one shard from the given start; the result weighs as much as its tokens."""

    def refine(table: pa.Table, answers: pa.Table) -> pa.Table:
        s = Shard.stored(table.sort_by("_at")) if table.num_rows else None
        if s is None or not s.training.any():
            return _model(0.0, start, np.zeros(0), np.zeros((0, DIMENSIONS + 1))).append_column("shard", pa.array([0], pa.int32()))
        classes, steps, _ = vocabulary.classes(s.hashes, _answered(answers))
        target, one, two = s.contexts(classes)
        model, words = LogBilinear.unpacked(start), WordVectors(vocabulary.tree, LogBilinear.unpacked(start))
        passed = np.zeros(len(words.weights))
        if with_words:
            passed = words.train(steps[:, s.ids], one, two, np.flatnonzero(s.training))
        model.train(target[s.training], one[s.training], two[s.training], noise)
        out = _model(float(s.training.sum()), model.packed(), passed, words.weights)
        return out.append_column("shard", pa.array([table.column("shard")[0].as_py()], pa.int32()))

    return refine


def _average(n_branches: int):
    """Mean weights: of the class model by tokens, of each branch by the tokens that passed its node."""

    def average(key: tuple, models: pa.Table) -> pa.Table:
        total, n = np.zeros(1), 0.0
        passed, vectors = np.zeros(n_branches), np.zeros((n_branches, DIMENSIONS + 1))
        for m in models.select(["n", "weights", "branches", "passed", "vectors"]).to_pylist():
            total = total + m["n"] * np.frombuffer(m["weights"], np.float32).astype(np.float64)
            n += m["n"]
            at, weight = np.frombuffer(m["branches"], np.int32), np.frombuffer(m["passed"], np.float32)
            passed[at] += weight
            vectors[at] += weight[:, None] * np.frombuffer(m["vectors"], np.float16).reshape(-1, DIMENSIONS + 1)
        mean = _model(n, (total / n).astype(np.float32).tobytes(), passed, vectors / np.maximum(passed, 1)[:, None])
        return mean.append_column("shard", pa.array([key[0].as_py()], pa.int32()))

    return average


def _averaged(models: DataFrame, n: int, start: bytes, tree: WordTree) -> tuple[bytes, np.ndarray]:
    """Mean weights of the class model and of the words, about 16 models at a time: no task holds many."""
    average, vectors = _average(len(tree.bias)), np.c_[np.zeros((len(tree.bias), DIMENSIONS), np.float32), tree.bias]
    models = models.filter("n > 0")
    while True:
        n = -(-n // 16)
        models = models.groupBy(F.pmod("shard", F.lit(n)).alias("g")).applyInArrow(average, f"{_MODELS}, shard int")
        if n == 1:
            break
    mean = models.first()
    if mean is None:
        return start, vectors
    vectors[np.frombuffer(mean["branches"], np.int32)] = np.frombuffer(mean["vectors"], np.float16).reshape(-1, DIMENSIONS + 1)
    return bytes(mean["weights"]), vectors


def _score(vocabulary: Vocabulary, weights: bytes, words: WordVectors):
    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = table.sort_by("_at")
        s, counts = Shard.stored(table), _answered(answers)
        classes, steps, shares = vocabulary.classes(s.hashes, counts)
        target, one, two = s.contexts(classes)
        model = _class_table(weights)[two, one, target] + shares[s.ids] + words.scores(steps[:, s.ids], one, two)
        n, v = vocabulary.n_tokens, vocabulary.n_types
        base = (np.log10(counts + 1.0) - np.log10(n + v + 1.0))[s.ids]
        starts = np.r_[0, s.ends[:-1]]
        per_document = lambda x: np.add.reduceat(x, starts)
        out = table.drop_columns(["shard", "training", *_STORED])
        for name, values in (
            ("n_tokens", s.ends - starts), ("n_known", per_document((counts > 0)[s.ids].astype(np.int64))),
            ("base_score", per_document(base.astype(np.float64))), ("score", per_document(model.astype(np.float64))),
        ):
            out = out.append_column(name, pa.array(values))
        return out.append_column("train_tokens", pa.array([n] * table.num_rows, pa.int64()))

    return score


def score_documents(
    docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text", shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Train on the documents that ``training`` picks, and score all of them.

    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by add-one word counts) and ``score`` (by the
    model); the text is dropped, as are input columns named like the results. A null or
    blank text is one token, its end. Without any training documents nothing is known,
    and the model says the same for all words.
    """
    docs = without(docs, "n_tokens", "n_known", "base_score", "score", "train_tokens", "shard", "training", "_asked", *_STORED)
    docs, n = in_shards(docs.withColumn("training", F.coalesce(training, F.lit(False))), key, text, shard_bytes)
    n_ranges = -(-n // 4)
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != text]
    # Texts are cut into tokens once; all that follows reads token numbers.
    cut = materialise(docs.groupBy("shard").applyInArrow(_tokenise(text, n_ranges), ", ".join([*columns, "_at int, _size int, _ids binary", f"_asked {_ASKED}"])), "tokens")
    counted = cut.select("shard", F.inline("_asked"))
    docs = cut.withColumn("_hashes", F.transform("_asked", lambda a: a["hashes"])).drop("_asked")
    answers = materialise(
        counted.groupBy("part").applyInArrow(lambda part: _total(part, n_ranges), f"shard int, part int, counts binary, summary {_SUMMARY}"), "word-counts"
    )
    vocabulary = Vocabulary.of(answers)
    replies = answers.filter("shard >= 0").select("shard", "part", "counts")
    noise = (vocabulary.class_words + 1.0) ** 0.9
    noise /= noise.sum()
    weights = LogBilinear.start(noise).packed()
    for shards, with_words in ((F.col("shard") == 0, False), (F.lit(True), True)):
        own, told, context = docs.filter(shards).groupBy("shard"), replies.filter(shards).groupBy("shard"), weights
        refined = own.cogroup(told).applyInArrow(_refine(vocabulary, noise, weights, with_words), f"{_MODELS}, shard int")
        weights, vectors = _averaged(refined, n if with_words else 1, weights, vocabulary.tree)
    words = WordVectors(vocabulary.tree, LogBilinear.unpacked(context), vectors)
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name not in ("shard", "training", *_STORED)]
    schema = ", ".join([*kept, "n_tokens long, n_known long, base_score double, score double, train_tokens long"])
    return docs.groupBy("shard").cogroup(replies.groupBy("shard")).applyInArrow(_score(vocabulary, weights, words), schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document of the whole table; a seventh of them, by a hash of the id, is held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_documents(docs.withColumn("held_out", held_out), ~F.col("held_out"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
