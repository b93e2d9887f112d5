"""Reads comma-separated text with line breaks inside quotes, large files by many tasks at once.

Where a record starts depends on the number of quotes before it. So the quotes of every
part of a file are counted first. Running totals over the parts, one small row each, then
tell whether a part starts inside quotes, and all parts are cut into records in parallel.
Records that cross from one part into the next are put together at the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.session import materialise

#: How much of a record a row holds.
_WHOLE, _START, _MIDDLE, _END = range(4)
_PIECES = "part int, place long, piece int, text string"


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut lines (part, whether it starts inside quotes, whether a header comes first, text) into records or pieces.

    ``place`` counts the records that start in a part, from 0; a piece that goes on from
    the part before has -1.
    """
    part, inside, place, header, open_, began = None, 0, 0, False, [], False

    def piece(ended: bool) -> tuple:
        kind = (_WHOLE if ended else _START) if began else (_END if ended else _MIDDLE)
        return part, place - 1 if began else -1, kind, "\n".join(open_)

    for batch in batches:
        numbers = batch.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1), len(numbers)]
        for a, b in zip(edges, edges[1:]):
            if a == b:
                continue
            out = []
            if numbers[a] != part:
                if open_:
                    out.append(piece(False))
                part, place, open_, began = int(numbers[a]), 0, [], False
                inside, header = int(batch.column(1)[a].as_py()), batch.column(2)[a].as_py()
            lines = batch.column(3).slice(a, b - a)
            after = (inside + np.cumsum(pc.count_substring(lines, '"').to_numpy())) % 2
            before = np.append(inside, after[:-1])
            inside = int(after[-1])
            starts = (before == 0) & (pc.utf8_length(pc.utf8_rtrim(lines, "\r")).to_numpy() > 0)
            if header and starts.any():
                starts[np.argmax(starts)] = header = False
            places = place + np.cumsum(starts) - 1
            for i in np.flatnonzero((before == 1) | (after == 1)).tolist():
                if before[i] == 0:
                    open_, began, place = [], bool(starts[i]), int(places[i]) + 1
                open_.append(lines[i].as_py())
                if after[i] == 0:
                    out.append(piece(True))
                    open_ = []
            alone = starts & (after == 0)
            place = int(places[-1]) + 1
            n = int(alone.sum())
            yield _batch([np.full(n, part), places[alone], np.full(n, _WHOLE), lines.filter(pa.array(alone))])
            if out:
                yield _batch(list(zip(*out)))
    if open_:
        yield _batch([[c] for c in piece(False)])


def _batch(columns: list) -> pa.RecordBatch:
    types = [pa.int32(), pa.int64(), pa.int32(), pa.string()]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types)], ["part", "place", "piece", "text"])


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType, place: str = "place") -> DataFrame:
    """The records of headered files, with ``place``, their number from 1 in the order of file names and of each file.

    Quotes inside a value are doubled, and a value that holds quotes, commas or line breaks
    is quoted. Lines may end in line feeds with or without a carriage return; those inside
    quotes stay as they are. Blank lines are no records. An empty field is null. A compressed
    file is one part, because it can't be read from its middle.
    """
    lines = spark.read.text(path, lineSep="\n").select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    parts, inside, last = [], 0, None
    for i, r in enumerate(sorted(lines.groupBy("file", "start").agg(F.sum(quotes).alias("n")).collect())):
        inside = inside if r["file"] == last else 0
        parts.append((r["file"], r["start"], i, inside, r["file"] != last))
        inside, last = (inside + r["n"]) % 2, r["file"]
    table = F.broadcast(spark.createDataFrame(parts, "file string, start long, part int, inside int, header boolean"))
    cut = lines.join(table, ["file", "start"]).select("part", "inside", "header", "value").mapInArrow(_records, _PIECES)
    cut = materialise(cut, "records")

    started = cut.filter(F.col("place") >= 0)
    counts = {r["part"]: r["n"] for r in started.groupBy("part").agg((F.max("place") + 1).alias("n")).collect()}
    first = np.cumsum([1, *[counts.get(p[2], 0) for p in parts]]).tolist()
    offsets = F.broadcast(spark.createDataFrame([(p[2], p[0], n) for p, n in zip(parts, first)], "part int, file string, first long"))
    placed = cut.join(offsets, "part").select("part", "file", "piece", "text", F.when(F.col("place") >= 0, F.col("first") + F.col("place")).alias(place))
    # At most two pieces a part: the end of one record and the start of another.
    in_order = Window.partitionBy("file").orderBy("part", F.col(place).asc_nulls_first())
    broken = placed.filter(F.col("piece") != _WHOLE).withColumn(place, F.last(place, ignorenulls=True).over(in_order))
    pieces = F.array_sort(F.collect_list(F.struct("part", F.when(F.col("piece") == _START, 1).otherwise(0).alias("k"), "text")))
    joined = broken.filter(F.col(place).isNotNull()).groupBy(place).agg(F.array_join(F.transform(pieces, lambda p: p["text"]), "\n").alias("text"))
    records = placed.filter(F.col("piece") == _WHOLE).select(place, "text").unionByName(joined)

    text = F.when(F.col("text").endswith("\r"), F.expr("left(text, length(text) - 1)")).otherwise(F.col("text"))
    options = {"quote": '"', "escape": '"', "multiLine": "true", "nullValue": "", "emptyValue": ""}
    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = records.select(place, F.from_csv(text, names, options).alias("r"))
    empty = lambda f: F.nullif(F.col(f"r.`{f.name}`"), F.lit("")) if isinstance(f.dataType, T.StringType) else F.col(f"r.`{f.name}`")
    return parsed.select(place, *[empty(f).alias(f.name) for f in schema.fields])
