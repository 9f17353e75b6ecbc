"""Score texts with a word-pair language model that is learned from the whole corpus.

The model is a trie cut into shards: words sorted by hash, Elias-Fano coded pointers from each word
to the words seen after it, and a quantised probability for each of those. A shard holds one range
of hashes, so no task and no driver ever holds the whole model. Texts travel as slices of about
three quarters of a million tokens: each slice sends every shard its distinct word pairs once, with how often
training texts have them, and gets their probabilities back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricefold.llm.textblocks import TextBlock, mix
from pricefold.session import new_table_path
from pricefold.sources.arrow import byte_slices
from pricefold.sources.store import write_new

SLICE_TOKENS = 3 << 18
SHARD_TOKENS = 2 << 20
# How many tokens the single-word model weighs against those seen after a word.
PRIOR_TOKENS = 30.0
# A word with more than about this share of the tokens of an average shard has its successors dealt over all shards.
HOT_SHARE = 0.25
CODES_PER_DECADE = 4000
UNSEEN = np.uint16(65535)
START, END = np.uint64(1), np.uint64(2)

SLICE = "slice long, doc_ids array<long>, learned array<boolean>, lengths binary, words binary, codes binary, trained long, tokens long"
ASKED = "shard int, slice long, words binary, seen binary, contexts binary, degrees binary, successors binary, pairs binary"
ANSWER = "shard int, slice long, seen binary, codes binary, distinct long"
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


class EliasFano:
    """A rising sequence of whole numbers in about two bits a number plus its low bits."""

    def __init__(self, values: np.ndarray):
        n, most = len(values), int(values[-1]) if len(values) else 0
        self.shift = max(0, (most // max(n, 1)).bit_length() - 1)
        self.low = (values & ((1 << self.shift) - 1)).astype(np.uint32)
        bits = np.zeros((most >> self.shift) + n + 1, np.uint8)
        bits[(values >> self.shift) + np.arange(n)] = 1
        self.high = np.packbits(bits, bitorder="little")
        self._before = np.concatenate([[0], np.cumsum(_SET_BITS[self.high])])

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        """The i-th numbers: where the i-th set bit is tells the high part."""
        byte = np.searchsorted(self._before, i, side="right") - 1
        place = 8 * byte + _NTH_BIT[self.high[byte], i - self._before[byte]]
        return ((place - i) << self.shift) | self.low[i]


_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_SET_BITS = _BITS.sum(axis=1).astype(np.int64)
_NTH_BIT = np.argsort(1 - _BITS, axis=1, kind="stable").astype(np.int64)


def names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row at a time, since each may hold megabytes."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


@dataclass
class Trie:
    """Words in order of hash, pointers to their successors, and the successors' quantised probabilities."""

    words: np.ndarray
    pointers: EliasFano
    successors: np.ndarray
    codes: np.ndarray

    def look_up(self, word: np.ndarray, successor: np.ndarray) -> np.ndarray:
        """Code of each pair (position of the word, mark of its successor): a search among the word's successors only."""
        low, end = self.pointers[word], self.pointers[word + 1]
        high = end.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            less = open_ & (self.successors[np.minimum(middle, len(self.successors) - 1)] < successor)
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
        at = np.minimum(low, max(len(self.successors) - 1, 0))
        if not len(self.successors):
            return np.full(len(word), UNSEEN)
        return np.where((low < end) & (self.successors[at] == successor), self.codes[at], UNSEEN)


def build(words: np.ndarray, totals: np.ndarray, word: np.ndarray, successor: np.ndarray, counts: np.ndarray) -> Trie:
    """Trie of the pairs seen in training; the share of each pair leaves room for the single-word model."""
    keys, place = np.unique((word.astype(np.uint64) << np.uint64(32)) | successor, return_inverse=True)
    counts = np.bincount(place, counts, len(keys))
    keys, counts = keys[counts > 0], counts[counts > 0]
    owner = (keys >> np.uint64(32)).astype(np.int64)
    share = counts / (totals[owner] + PRIOR_TOKENS)
    codes = np.minimum(np.rint(-np.log10(share) * CODES_PER_DECADE), UNSEEN - 1).astype(np.uint16)
    pointers = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(words)))])
    return Trie(words, EliasFano(pointers), keys.astype(np.uint32), codes)


def slices(docs: DataFrame, learned: Column) -> DataFrame:
    """Texts as slices of tokens: the slice's distinct words by hash, and each token's place among them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def packed() -> pa.RecordBatch:
            ids, flags, lengths, tokens = zip(*held)
            ids, flags, lengths = pa.concat_arrays(ids), pa.concat_arrays(flags), np.concatenate(lengths)
            words, codes = np.unique(np.concatenate(tokens), return_inverse=True)
            trained = int((lengths - 1)[np.asarray(flags.to_numpy(zero_copy_only=False), bool)].sum())
            columns = [pa.array([number]), *(pa.ListArray.from_arrays([0, len(x)], x) for x in (ids, flags))]
            columns += [pa.array([x.tobytes()]) for x in (lengths, words, codes.astype(np.uint32))]
            return pa.record_batch([*columns, pa.array([trained]), pa.array([int(lengths.sum())])], names=names(SLICE))

        for part in byte_slices(batches):
            block = TextBlock(part.column("text"), lower=True)
            starts, ends, first = block.words
            lengths = np.diff(first) + 2
            borders = np.cumsum(lengths)
            tokens = np.zeros(int(borders[-1]), np.uint64)
            inner = np.ones(len(tokens), bool)
            inner[borders - 1] = inner[borders - lengths] = False
            tokens[inner] = mix(block.hashes(starts, ends)) | np.uint64(4)  # apart from the two marks
            tokens[borders - lengths], tokens[borders - 1] = START, END
            held.append((part.column("doc_id"), part.column("learned"), lengths, tokens))
            size += len(tokens)
            if size >= SLICE_TOKENS:
                yield packed()
                number, held, size = number + 1, [], 0
        if held:
            yield packed()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(learned, F.lit(False)).alias("learned"))
    return rows.mapInArrow(cut, SLICE)


class Pairs:
    """The distinct word pairs of a slice, in the order in which the shards get them."""

    def __init__(self, row: dict, shards: int, hot: np.ndarray):
        self.words, codes = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["codes"], np.uint32).astype(np.int64)
        self.lengths = np.frombuffer(row["lengths"], np.int64)
        learned = np.repeat(np.array(row["learned"], bool), self.lengths)
        n = len(self.words)
        self.codes, self.follows = codes, np.ones(len(codes), bool)
        self.follows[np.cumsum(self.lengths) - self.lengths] = False  # the start mark follows nothing
        self.seen = np.bincount(codes[learned], minlength=n)
        at = np.flatnonzero(self.follows)
        keys, self.place = np.unique(codes[at - 1] * n + codes[at], return_inverse=True)
        self.counts = np.bincount(self.place[learned[at]], minlength=len(keys))
        self.word, self.successor = np.divmod(keys, n)
        home = shard_of(self.words, shards)
        self.borders = np.searchsorted(home, np.arange(shards + 1))
        at_hot = np.minimum(np.searchsorted(hot, self.words), max(len(hot) - 1, 0))
        self.hot = np.where(hot[at_hot] == self.words, at_hot, -1) if len(hot) else np.full(n, -1)
        is_hot = self.hot[self.word] >= 0
        shard = np.where(is_hot, home[self.successor], home[self.word])
        self.order = np.lexsort((is_hot, shard))  # stable: pairs stay sorted by word, those of hot words come last
        self.cuts = np.searchsorted(shard[self.order], np.arange(shards + 1))


def shard_of(words: np.ndarray, shards: int) -> np.ndarray:
    """Shards are equal ranges of hashes."""
    return ((words >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def hot_words(table: DataFrame, tokens: int, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Words that make up more than about ``share`` of all training tokens, and how often they occur.

    A word with this share of all tokens has it in some slice, which reports it. Fewer than
    2 / share words reach the driver.
    """

    def counts(wanted: np.ndarray | None):
        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in rows_of(batches):
                words = np.frombuffer(row["words"], np.uint64)
                learned = np.repeat(np.array(row["learned"], bool), np.frombuffer(row["lengths"], np.int64))
                n = np.bincount(np.frombuffer(row["codes"], np.uint32)[learned], minlength=len(words))
                keep = n > share * max(n.sum(), 1) if wanted is None else np.isin(words, wanted)
                yield pa.record_batch([pa.array(words[keep].view(np.int64)), pa.array(n[keep])], names=["word", "n"])

        return table.select("words", "learned", "lengths", "codes").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))

    found = counts(None).filter(F.col("n") > share * tokens / 2).toArrow().column("word").to_numpy().view(np.uint64)
    if not len(found):
        return found, np.zeros(0, np.int64)
    exact = counts(found).toArrow()
    words, n = exact.column("word").to_numpy().view(np.uint64), exact.column("n").to_numpy()
    order = np.argsort(words)
    return words[order], n[order]


def ask(table: DataFrame, shards: int, hot: np.ndarray) -> DataFrame:
    """For every slice and shard: the slice's words of that shard and the words that follow them."""

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            p = Pairs(row, shards, hot)
            marks = successor_marks(p.words)
            for k in range(shards):
                a, b = p.borders[k], p.borders[k + 1]
                own = p.order[p.cuts[k] : p.cuts[k + 1]]
                if a == b and not len(own):
                    continue
                # A word's place in this shard; hot words, in order of hash as the pairs are, come after the shard's own.
                place = np.where(p.hot[p.word[own]] >= 0, b - a + p.hot[p.word[own]], p.word[own] - a)
                contexts, degrees = np.unique(place, return_counts=True)
                parts = [p.seen[a:b], contexts, degrees, marks[p.successor[own]], p.counts[own]]
                parts = [p.words[a:b].tobytes(), *(x.astype(np.uint32).tobytes() for x in parts)]
                yield pa.record_batch([pa.array([k], pa.int32()), pa.array([row["slice"]]), *(pa.array([x]) for x in parts)], names=names(ASKED))

    return table.select("slice", "learned", "lengths", "words", "codes").mapInArrow(asked, ASKED)


def successor_marks(words: np.ndarray) -> np.ndarray:
    """32 bits that tell a word apart from the others that follow the same word."""
    return (mix(words) >> np.uint64(32)).astype(np.uint32)


def answer(asked: DataFrame, shards: int, hot: np.ndarray, hot_counts: np.ndarray) -> DataFrame:
    """Build each shard's trie from all that the slices sent it, and look up their words and pairs in it."""

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, own in groupby(rows_of(batches), key=lambda row: row["shard"]):
            held, slices = [], []
            for row in own:
                slices.append(row["slice"])
                held.append({name: np.frombuffer(row[name], np.uint64 if name == "words" else np.uint32) for name in names(ASKED)[2:]})
            words, place = np.unique(np.concatenate([x["words"] for x in held]), return_inverse=True)
            seen = np.bincount(place, np.concatenate([x["seen"] for x in held]), len(words)).astype(np.int64)
            n, borders = len(words), np.cumsum([0, *(len(x["words"]) for x in held)])
            contexts = [np.repeat(np.concatenate([place[a:b], n + np.arange(len(hot))])[x["contexts"]], x["degrees"]) for x, a, b in zip(held, borders, borders[1:])]
            trie = build(np.concatenate([words, hot]), np.concatenate([seen, hot_counts]), np.concatenate(contexts),
                         np.concatenate([x["successors"] for x in held]), np.concatenate([x["pairs"] for x in held]))
            distinct = int(((seen > 0) & (words != START)).sum())
            for number, x, context, a, b in zip(slices, held, contexts, borders, borders[1:]):
                parts = [seen[place[a:b]].tobytes(), trie.look_up(context, x["successors"]).tobytes(), distinct]
                yield pa.record_batch([pa.array([shard], pa.int32()), *(pa.array([x]) for x in (number, *parts))], names=names(ANSWER))
                distinct = 0  # told once a shard

    return asked.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(answered, ANSWER)


def language_scores(docs: DataFrame, learned: Column) -> tuple[DataFrame, int]:
    """Log10 probability of every text under a model of the ``learned`` ones, and the number of their tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Tokens are the words in lower
    case and one end mark per text. ``base_score`` is that of the single-word model with one added to each
    count; ``score`` mixes it with how often each word follows the one before. A null text
    holds only its end mark. Repeated rows are scored alike, each in a row of its own, and count
    as often as they occur. When nothing is learned every word is new. An empty table gives no rows.
    """
    spark = docs.sparkSession
    table = write_new(slices(docs, learned), new_table_path(spark, "token_slices"))
    n, tokens, cuts = table.agg(*(F.coalesce(x, F.lit(0)) for x in (F.sum("trained"), F.sum("tokens"), F.count("*")))).first()
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-tokens // SHARD_TOKENS))
    hot, hot_counts = hot_words(table, n, HOT_SHARE / shards)
    answers = write_new(answer(ask(table, shards, hot), shards, hot, hot_counts), new_table_path(spark, "token_answers"))
    distinct = answers.agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]
    whole = n + distinct + 1

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            p = Pairs(row, shards, hot)
            seen, codes = np.zeros(len(p.words), np.int64), np.full(len(p.order), UNSEEN)
            for x in row["answers"]:
                k = x["shard"]
                seen[p.borders[k] : p.borders[k + 1]] = np.frombuffer(x["seen"], np.int64)
                codes[p.order[p.cuts[k] : p.cuts[k + 1]]] = np.frombuffer(x["codes"], np.uint16)
            base = (seen + 1) / whole
            share = np.where(codes == UNSEEN, 0, 10 ** (-codes.astype(np.float64) / CODES_PER_DECADE))
            chance = share + PRIOR_TOKENS / (seen[p.word] + PRIOR_TOKENS) * base[p.successor]
            tokens = p.codes[p.follows]
            first = np.cumsum(p.lengths - 1) - (p.lengths - 1)
            known, base_score, score = (np.add.reduceat(x, first) for x in ((seen > 0)[tokens].astype(np.int64), np.log10(base)[tokens], np.log10(chance)[p.place]))
            columns = [pa.array(row["doc_ids"], pa.int64()), *(pa.array(x) for x in (p.lengths - 1, known, base_score, score))]
            yield pa.record_batch(columns, names=names(SCORES))

    answers = answers.groupBy("slice").agg(F.collect_list(F.struct("shard", "seen", "codes")).alias("answers"))
    rows = table.select("slice", "doc_ids", "learned", "lengths", "words", "codes").join(answers, "slice")
    return rows.mapInArrow(scored, SCORES), n


def is_held_out(doc_id: Column) -> Column:
    """A fixed seventh of the documents, by a checksum of the id, that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of the documents outside the held-out seventh."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scores, trained = language_scores(docs, ~is_held_out(F.col("doc_id")))
    return scores.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
                         F.lit(trained).cast("long").alias("train_tokens"), "base_score", "score")
