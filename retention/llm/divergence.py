"""How the sources of each language differ in their vocabulary.

Two passes read the texts. The first counts, exactly, in how many documents of a language each term occurs; rare terms
go. The kept ones get a minimal perfect hash in shards. The second pass looks every term up there, compares it with the
stored one, and counts it in a dense array per source. Shares of terms, as integers, then show which sources are unlike and
which terms a source overuses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retention.llm.perfect_hash import PerfectHash, ShardedHash, shard_numbers
from retention.llm.words import text_slices
from retention.session import durable

SHARD_TERMS = 250_000
#: Terms whose hashes are sent to the workers at once, about 50 MB. Larger vocabularies take several passes over the texts.
TERMS_AT_ONCE = 2_000_000
#: Counters that a worker holds at once (8 bytes each); beyond that, the source counted longest is passed on.
HELD_COUNTERS = 8_000_000
#: Cells of a source-by-term table compared in one task.
TABLE_CELLS = 50_000

SCALE, SMOOTHING = 1_000_000_000, 5

_byte = np.arange(256, dtype=np.uint8)
_upper = (_byte >= 65) & (_byte <= 90)
_TERM_BYTES = np.where(_upper, _byte + 32, np.where((_byte >= 97) & (_byte <= 122) | (_byte >= 128), _byte, 32)).astype(np.uint8)


def split_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All terms of the texts: the row and the number of each, and the distinct terms by number. A term is a run of ASCII
    letters and characters beyond ASCII; A to Z count as lower case."""
    texts = texts.cast(pa.string())
    _, ends, content = texts.buffers()
    plain = _TERM_BYTES[np.frombuffer(content, np.uint8)] if content else np.zeros(0, np.uint8)
    spaced = pa.StringArray.from_buffers(len(texts), ends, pa.py_buffer(plain), None, 0, texts.offset)
    words = pc.ascii_split_whitespace(spaced)
    rows = np.repeat(np.arange(len(texts)), words.value_lengths().to_numpy(zero_copy_only=False))
    coded = words.flatten().dictionary_encode()
    numbers, distinct = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.cast(pa.binary())
    real = np.not_equal(pc.binary_length(distinct).to_numpy(zero_copy_only=False), 0)[numbers] if len(numbers) else numbers.astype(bool)
    return rows[real], numbers[real].astype(np.int64), distinct


def _text_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            # A copy of its own: a slice would refer to the texts of the whole batch.
            yield pa.Table.from_batches([part]).take(pa.array(np.arange(part.num_rows))).combine_chunks().to_batches()[0]


def document_counts(docs: DataFrame) -> DataFrame:
    """``(lang, term, docs)``: in how many documents of a language each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _text_parts(batches):
            rows, terms, distinct = split_terms(part.column("text"))
            once = np.unique(rows * len(distinct) + terms)
            langs = part.column("lang").dictionary_encode()
            own = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64)[once // max(1, len(distinct))]
            pairs, counts = np.unique(own * len(distinct) + once % max(1, len(distinct)), return_counts=True)
            yield pa.record_batch(
                {
                    "lang": langs.dictionary.take(pa.array(pairs // max(1, len(distinct)))),
                    "term": distinct.take(pa.array(pairs % max(1, len(distinct)))),
                    "docs": counts.astype(np.int64),
                }
            )

    return docs.select("lang", "text").mapInArrow(count, "lang string, term binary, docs long").groupBy("lang", "term").agg(F.sum("docs").alias("docs"))


def hash_terms(kept: DataFrame, shards: int) -> DataFrame:
    """Perfect hashes of the terms of every language, in so many shards each."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("lang"), shard_numbers(batch.column("term"), shards), batch.column("term")], ["lang", "shard", "term"])

    def build(table: pa.Table) -> pa.Table:
        made = PerfectHash.build(table["term"].combine_chunks())
        columns = {"seed": pa.array([made.seed], pa.int64()), "levels": pa.array([made.levels], pa.list_(pa.binary())), "terms": pa.array([made.keys.to_pylist()], pa.list_(pa.binary()))}
        return pa.table({"lang": table["lang"][:1], "shard": table["shard"][:1], **columns})

    dealt = kept.select("lang", "term").mapInArrow(deal, "lang string, shard long, term binary")
    return dealt.groupBy("lang", "shard").applyInArrow(build, "lang string, shard long, seed long, levels array<binary>, terms array<binary>")


def count_by_source(docs: DataFrame, hashes: DataFrame, shards: int, rounds: int) -> DataFrame:
    """``(lang, source, slot, count)``: how often each kept term occurs in each source that has it."""
    spark = docs.sparkSession
    found = spark.createDataFrame([], "lang string, source string, slots array<long>, counts array<long>")
    for number in range(rounds):
        held: dict[str, dict[int, PerfectHash]] = {}
        for row in hashes.where(F.pmod(F.xxhash64("lang", "shard"), F.lit(rounds)) == number).collect():
            terms = pa.array(map(bytes, row.terms), pa.binary())
            held.setdefault(row.lang, {})[row.shard] = PerfectHash(row.seed, [bytes(bits) for bits in row.levels], terms)
        if held:
            index = {lang: ShardedHash(shards, own) for lang, own in held.items()}
            found = found.union(_recount(docs, spark.sparkContext.broadcast(index)))
    each = found.select("lang", "source", F.explode(F.arrays_zip("slots", "counts")).alias("one"))
    return each.groupBy("lang", "source", F.col("one.slots").alias("slot")).agg(F.sum("one.counts").alias("count"))


def _recount(docs: DataFrame, shared: Broadcast[dict[str, ShardedHash]]) -> DataFrame:
    """Packed counts of every source. A worker holds an array of counters for each source, one for every term of the language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, counters = shared.value, {}

        def passed_on() -> pa.RecordBatch:
            lang, source = group = next(iter(counters))
            counts = counters.pop(group)
            some = np.flatnonzero(counts)
            packed = {"slots": index[lang].numbers[some], "counts": counts[some]}
            return pa.record_batch({"lang": [lang], "source": [source], **{name: pa.array([values], pa.list_(pa.int64())) for name, values in packed.items()}})

        for part in _text_parts(batches):
            rows, terms, distinct = split_terms(part.column("text"))
            names: dict[tuple[str, str], int] = {}
            own = [names.setdefault(pair, len(names)) for pair in zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), strict=True)]
            pairs, times = np.unique(np.array(own, np.int64)[rows] * len(distinct) + terms, return_counts=True)
            groups, terms = np.divmod(pairs, max(1, len(distinct)))
            starts = np.searchsorted(groups, np.arange(len(names) + 1))
            for lang in {lang for lang, _ in names} & index.keys():
                mine = [(group, slice(starts[number], starts[number + 1])) for group, number in names.items() if group[0] == lang]
                slots = np.full(len(distinct), -1, np.int64)
                asked = np.unique(np.concatenate([terms[place] for _, place in mine]))
                slots[asked] = index[lang].find(distinct.take(pa.array(asked)))
                for group, place in mine:
                    if group not in counters:
                        size = len(index[lang].numbers)
                        while counters and size + sum(map(len, counters.values())) > HELD_COUNTERS:
                            yield passed_on()
                        counters[group] = np.zeros(size, np.int64)
                    kept = slots[terms[place]] >= 0
                    counters[group][slots[terms[place]][kept]] += times[place][kept]
        while counters:
            yield passed_on()

    return docs.mapInArrow(count, "lang string, source string, slots array<long>, counts array<long>")


def _share(count: Column, total: Column) -> Column:
    """The smoothed share of a term, in billionths, plus one. Integers all the way, wide enough for any count."""
    wide = lambda x: x.cast("decimal(20,0)")
    return F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * wide(count + SMOOTHING), wide(total)) + 1


def source_divergence(
    docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source", least_documents: int = 30,
    most_terms: int = 50,
) -> DataFrame:
    """Compare the sources of every language by the shares of its terms: ``lang, source, part, item, value, rank``.

    A language keeps the terms in at least ``least_documents`` of its documents. A source gives a term the share
    ``1 + floor(10^9 (count + 5) / (N + 5 V))`` of N kept terms counted there and V distinct ones in the language.

    ``part`` is ``pair`` for every other source (``item``) with the sum of absolute differences over all kept terms, 0 without
    any; or ``term`` for the terms that the source has and gives a larger share than the language as a whole, with that
    difference, the first ``most_terms`` only. ``rank`` counts from 1 by falling value, ties by item.

    Nulls in the three columns count as empty text; other columns are ignored. An empty table gives no row.
    """
    read = [F.coalesce(F.col(column), F.lit("")).alias(name) for name, column in (("lang", lang_column), ("source", source_column), ("text", text_column))]
    docs = docs.select(*read)
    kept = durable(document_counts(docs).where(F.col("docs") >= least_documents))
    distinct = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    most, terms = distinct.agg(F.coalesce(F.max("terms"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    shards = most // SHARD_TERMS + 1
    hashes = durable(hash_terms(kept, shards))
    counts = durable(count_by_source(docs, hashes, shards, terms // TERMS_AT_ONCE + 1))

    sums = counts.groupBy("lang", "source").agg(F.sum("count").alias("found"))
    total = (F.coalesce("found", F.lit(0)) + SMOOTHING * F.coalesce("terms", F.lit(0))).alias("total")
    groups = docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(distinct, "lang", "left")
    groups = durable(groups.select("lang", "source", F.coalesce("terms", F.lit(0)).alias("terms"), total))
    shares = counts.join(groups, ["lang", "source"]).select("lang", "source", "slot", _share(F.col("count"), F.col("total")).alias("share"))

    ranked = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    columns = ["lang", "source", "part", "item", "value", F.row_number().over(ranked).alias("rank")]
    pairs = _source_differences(shares, groups).select(*columns)

    whole = counts.groupBy("lang", "slot").agg(F.sum("count").alias("count"))
    totals = whole.groupBy("lang").agg(F.sum("count").alias("found")).join(distinct, "lang").select("lang", total)
    usual = whole.join(totals, "lang").select("lang", "slot", _share(F.col("count"), F.col("total")).alias("usual"))
    over = shares.join(usual, ["lang", "slot"]).where("share > usual").select("lang", "source", "slot", F.expr("share - usual").alias("value"))
    names = hashes.select("lang", "shard", F.posexplode("terms").alias("place", "term")).select(
        "lang", F.expr("shiftleft(shard, 32) + place").alias("slot"), F.col("term").cast("string").alias("item")
    )
    terms = over.join(names, ["lang", "slot"]).withColumn("part", F.lit("term")).select(*columns).where(F.col("rank") <= most_terms)
    return pairs.union(terms)


def _source_differences(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum of absolute share differences for every two sources of a language, in both directions. The terms are dealt into
    blocks, so that a task holds a table of bounded size: all sources of a language by the terms of a block. A source without
    a term has the smoothed share of none; every kept term occurs in some source."""
    blocks = groups.groupBy("lang").agg((F.floor(F.count("*") * F.max("terms") / TABLE_CELLS) + 1).alias("blocks"))
    placed = shares.join(blocks, "lang").withColumn("block", F.expr("pmod(xxhash64(slot), blocks)")).drop("blocks")
    none = F.when(F.col("terms") > 0, _share(F.lit(0), F.greatest("total", F.lit(1)))).otherwise(0).alias("none")
    every = groups.select("lang", "source", none).join(blocks, "lang").select("lang", "source", "none", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"))

    def compare(found: pa.Table, every: pa.Table) -> pa.Table:
        every = every.sort_by("source")
        sources = every["source"].combine_chunks()
        slots, columns = np.unique(found["slot"].to_numpy(), return_inverse=True)
        table = np.repeat(every["none"].to_numpy()[:, None], len(slots), axis=1)
        table[pc.index_in(found["source"], sources).to_numpy(), columns] = found["share"].to_numpy()
        values = [np.abs(table[row + 1 :] - table[row]).sum(axis=1) for row in range(len(sources))]
        a = np.repeat(np.arange(len(sources)), [len(some) for some in values])
        b = np.concatenate([np.arange(row + 1, len(sources)) for row in range(len(sources))]) if len(sources) else a
        lang = pa.array([every["lang"][0].as_py()] * len(a), pa.string())
        return pa.table({"lang": lang, "a": sources.take(pa.array(a)), "b": sources.take(pa.array(b)), "value": np.concatenate(values)})

    met = placed.groupBy("lang", "block").cogroup(every.groupBy("lang", "block"))
    half = met.applyInArrow(compare, "lang string, a string, b string, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    return half.select("lang", both.alias("pair"), "value").select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")
