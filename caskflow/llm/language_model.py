"""Language-model scores of documents, from word counts of the whole corpus.

Each word is predicted from the word before it. A context keeps ``DISCOUNT`` of every kind of
successor it has seen, and hands that share out by how common the next word is by itself:

    P(next | context) = (max(count - DISCOUNT, 0) + DISCOUNT * kinds * P(next)) / total

A context never seen in training, and the start of a text, leave P(next) alone.

Texts are packed in batches, each with its own vocabulary. A batch asks for every distinct
pair of words in it once: the pairs travel to the shard of their context, which adds up the
training counts of all batches, builds a trie of them and looks the pairs up. The answers
return to the batch, where every word of its texts is scored. No task ever holds the whole
model, and its size follows the corpus.

A very frequent word says little about the next one and would fill its shard. The context of
the ``FREQUENT`` commonest words is therefore the word and the one before it, which spreads
them over all shards; their own counts are a small table that every task gets. A context that
still occurs more than ``LARGE`` times, as in texts that repeat one word, is split into parts by
the next word. Each part is looked up like a context, and a small table joins their sums.
"""

from __future__ import annotations

import math
from tempfile import TemporaryDirectory
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskflow.llm.ngram_trie import STEP, PairTrie
from caskflow.llm.stored import stored
from caskflow.llm.words import mix, slices, word_hashes
from caskflow.session import checkpoint_dir

DISCOUNT = 0.75
#: Added to every count by the plain estimate that scores are compared with.
ADDED = 0.1
#: Characters of text per shard.
SHARD_TEXT = 12_000_000
#: Bytes of text whose pairs are packed together.
PACKED_TEXT = 4_000_000
#: Number of words whose context is two words long.
FREQUENT = 1000
#: Occurrences of a context from which on it is split, and those per part.
LARGE = 500_000
#: Steps from a context to a next word that a shard looks up at once.
LOOKED_UP = 200_000
#: Stands for the end of a text as the successor of its last word.
END = np.uint64(0)

#: Marks the answer that holds a shard's sums for parts of large contexts.
PARTS = -1

#: The code of a logarithm that is missing, as the pair or context was not seen in training.
UNSEEN = 65535

_PACKED = ("batch long, bytes long, learned long, ids binary, train binary, sizes binary, words binary, places binary")
_ASKED = "shard int, batch long, contexts binary, kinds binary, following binary, counts binary"
_ANSWERED = "shard int, batch long, totals binary, context_logs binary, pair_logs binary"
_SUMS = ("words", "known", "plain", "score")


class Model(NamedTuple):
    """What every task knows: the commonest words, ascending, their training counts, and the
    numbers of different and of all training tokens and of training texts."""

    frequent: np.ndarray
    frequent_counts: np.ndarray
    distinct: int
    total: int
    ends: int

    def single(self, counts: np.ndarray) -> np.ndarray:
        """The probability of tokens by themselves, from their training counts. What the known
        tokens give up is shared evenly by all of them and one unknown token."""
        if not self.total:
            return np.ones(len(counts))
        return (np.maximum(counts - DISCOUNT, 0) + DISCOUNT * self.distinct / (self.distinct + 1)) / self.total


class Large(NamedTuple):
    """The large contexts, ascending, and how many parts each has; the keys of all parts,
    ascending, and the place of the context that each belongs to."""

    contexts: np.ndarray
    parts: np.ndarray
    keys: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, sizes: dict[int, int]) -> Large:
        contexts = np.array(sorted(sizes), np.uint64)
        parts = np.array([-(-sizes[context] // LARGE) for context in sorted(sizes)], np.uint64)
        owners = np.repeat(np.arange(len(contexts)), parts.astype(np.int64))
        part = np.arange(len(owners)) - np.repeat(np.cumsum(parts) - parts, parts.astype(np.int64)).astype(np.int64)
        keys = _part_keys(contexts[owners], part.astype(np.uint64))
        order = np.argsort(keys)
        return cls(contexts, parts, keys[order], owners[order])


class Texts(NamedTuple):
    """Texts of a batch: the ids, which ones to learn from, their numbers of words, the
    vocabulary, ascending, and the place in it of every word."""

    ids: np.ndarray
    train: np.ndarray
    sizes: np.ndarray
    words: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, row: dict) -> Texts:
        words = np.cumsum(_from_planes(row["words"], np.uint64), dtype=np.uint64)
        return cls(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["train"], bool), np.frombuffer(row["sizes"], np.uint32).astype(np.int64),
                   words, _from_planes(row["places"], _place_type(words)).astype(np.int64))


class Steps(NamedTuple):
    """The distinct steps from a context to the next word in a batch: the contexts, ascending,
    and for each step its context and next word as places. The end of a text has the place
    after the vocabulary. ``taken`` is the step that follows each word of the texts."""

    contexts: np.ndarray
    context: np.ndarray
    following: np.ndarray
    taken: np.ndarray


def _part_keys(contexts: np.ndarray, part: np.ndarray) -> np.ndarray:
    return mix(contexts + (part + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


def _find(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted value in ascending values, or -1."""
    if not len(values):
        return np.full(len(wanted), -1)
    places = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return np.where(values[places] == wanted, places, -1)


def _place_type(words: np.ndarray) -> type:
    return np.uint16 if len(words) <= 1 << 16 else np.uint32


def _pack(batches):
    """A row per run of (doc_id, text, train) rows, as ``Texts`` reads it."""
    first = TaskContext.get().partitionId() << 32
    for number, batch in enumerate(slices(batches, PACKED_TEXT), first):
        hashes, offsets = word_hashes(batch.column("text"))
        words, places = np.unique(hashes, return_inverse=True)
        train = batch.column("train").to_numpy(zero_copy_only=False)
        parts = (batch.column("doc_id").to_numpy(), train, np.diff(offsets).astype(np.uint32))
        text = batch.column("text")
        yield pa.RecordBatch.from_pylist([dict(zip(
            ("batch", "bytes", "learned", "ids", "train", "sizes", "words", "places"),
            (number, text.nbytes, int(train.sum()), *(part.tobytes() for part in parts),
             _planes(_gaps(words)), _planes(places.astype(_place_type(words))))))], _arrow(_PACKED))


def _arrow(schema: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(", "))])


def _word_counts(batches):
    """How often each word occurs in a batch of texts, and how often in training texts."""
    for batch in batches:
        for row in batch.to_pylist():
            texts = Texts.of(row)
            counts = [np.bincount(places, minlength=len(texts.words)) for places in (texts.places, texts.places[np.repeat(texts.train, texts.sizes)])]
            yield pa.RecordBatch.from_arrays([pa.array(texts.words.view(np.int64)), *map(pa.array, counts)], ["word", "n", "n_train"])


def _read_model(packed: DataFrame, ends: int) -> Model:
    counts = (packed.mapInArrow(_word_counts, "word long, n long, n_train long").groupBy("word")
              .agg(F.sum("n").alias("n"), F.sum("n_train").alias("n_train"))).checkpoint()
    rows = counts.where("n_train > 0").orderBy(F.desc("n_train"), "word").limit(FREQUENT).collect()
    distinct, total = counts.agg(F.count_if(F.col("n_train") > 0), F.coalesce(F.sum("n_train"), F.lit(0))).first()
    words = np.array([r.word for r in rows], np.int64).view(np.uint64)
    order = np.argsort(words)
    return Model(words[order], np.array([r.n_train for r in rows], np.int64)[order], distinct + (ends > 0), total + ends, ends)


def _contexts(texts: Texts, model: Model) -> np.ndarray:
    """The context that each word of the texts is for the next one."""
    contexts = texts.words[texts.places]
    before = np.append(END, contexts[:-1])[: len(contexts)]
    before[(np.cumsum(texts.sizes) - texts.sizes)[texts.sizes > 0]] = END
    often = np.isin(texts.words, model.frequent)[texts.places]
    contexts[often] = mix(contexts[often] + before[often] * np.uint64(3) + np.uint64(1))
    return contexts


def _context_sizes(least: int, model: Model):
    """Function of packed texts giving the contexts that occur ``least`` times in a batch."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                contexts, n = np.unique(_contexts(Texts.of(row), model), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(contexts[n >= least].view(np.int64)), pa.array(n[n >= least])], ["context", "n"])

    return run


def _large_contexts(packed: DataFrame, batches: int, model: Model) -> Large:
    """All contexts that occur more than twice ``LARGE`` times, and some of those above it: in
    the batches left out, a context occurs no more than ``LARGE`` times together."""
    rows = (packed.mapInArrow(_context_sizes(max(1, LARGE // max(1, batches)), model), "context long, n long")
            .groupBy("context").agg(F.sum("n").alias("n")).where(F.col("n") > LARGE).collect())
    return Large.of({r.context % (1 << 64): r.n for r in rows})


def _steps(texts: Texts, model: Model, large: Large) -> Steps:
    following = np.append(texts.places[1:], 0)[: len(texts.places)]
    following[np.cumsum(texts.sizes)[texts.sizes > 0] - 1] = len(texts.words)
    contexts = _contexts(texts, model)
    place = _find(large.contexts, contexts)
    split = np.flatnonzero(place >= 0)
    following_words = np.append(texts.words, END)[following[split]]
    contexts[split] = _part_keys(contexts[split], (following_words >> np.uint64(32)) % large.parts[place[split]])
    contexts, context = np.unique(contexts, return_inverse=True)
    steps, taken = np.unique(context << 32 | following, return_inverse=True)
    return Steps(contexts, steps >> 32, steps & 0xFFFFFFFF, taken)


def _ask(shards: int, model: Model, large: Large):
    """Function of packed texts giving a row per shard: its contexts in order, how many kinds
    of successor each has in the batch, and the successors' keys and training counts."""
    edges = np.array([(n << 64) // shards for n in range(1, shards)], dtype=np.uint64)

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                texts = Texts.of(row)
                steps = _steps(texts, model, large)
                keys = (np.append(texts.words, END) >> np.uint64(32)).astype(np.uint32)[steps.following]
                counts = np.bincount(steps.taken[np.repeat(texts.train, texts.sizes)], minlength=len(keys)).astype(np.uint32)
                kinds = np.bincount(steps.context, minlength=len(steps.contexts)).astype(np.uint32)
                cuts = np.concatenate(([0], np.searchsorted(steps.contexts, edges), [len(steps.contexts)]))
                starts = np.append(0, np.cumsum(kinds, dtype=np.int64))[cuts]
                yield pa.RecordBatch.from_pylist([
                    {"shard": int(n), "batch": row["batch"], "contexts": _planes(_gaps(steps.contexts[cuts[n] : cuts[n + 1]])),
                     "kinds": _planes(kinds[cuts[n] : cuts[n + 1]]), "following": _planes(keys[starts[n] : starts[n + 1]]),
                     "counts": _planes(counts[starts[n] : starts[n + 1]])} for n in np.flatnonzero(np.diff(cuts))], _arrow(_ASKED))

    return run


def _planes(values: np.ndarray) -> bytes:
    """The lowest bytes of all values, then the next ones, and so on: the high bytes of small
    numbers are then runs of zeros, which compress to almost nothing. They are compressed here,
    as a shuffle's own codec gives common bytes no shorter codes. Their length comes first."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _length(part: bytes) -> int:
    """Bytes of the values in a part."""
    return int.from_bytes(part[:8], "little")


def _from_planes(part: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = pa.decompress(memoryview(part)[8:], _length(part), "zstd") if _length(part) else b""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *(_from_planes(part, kind) for part in column.to_pylist())])


def _gaps(ascending: np.ndarray) -> np.ndarray:
    return np.diff(ascending, prepend=np.uint64(0))


def _joined_gaps(column: pa.ChunkedArray) -> np.ndarray:
    """The ascending values of each row, stored as gaps."""
    return np.concatenate([np.empty(0, np.uint64), *(np.cumsum(_from_planes(part, np.uint64), dtype=np.uint64) for part in column.to_pylist())])


class Found(NamedTuple):
    """How often contexts occur in training, the logarithms of what they hand out to all words
    and of what they keep for each successor; and of those that are parts of large contexts,
    the keys, occurrences and kinds of successor."""

    totals: np.ndarray
    context_logs: np.ndarray
    pair_logs: np.ndarray
    parts: tuple[np.ndarray, np.ndarray, np.ndarray]


def _look_up(contexts: np.ndarray, kinds: np.ndarray, following: np.ndarray, counts: np.ndarray, large: Large) -> Found:
    """Add up the counts of equal steps, build a trie of them and look every step up in it."""
    contexts, context = np.unique(contexts, return_inverse=True)
    pairs, pair = np.unique(np.repeat(context, kinds).astype(np.uint64) << np.uint64(32) | following, return_inverse=True)
    counts = np.bincount(pair, counts, len(pairs))
    seen, owner = counts > 0, (pairs >> np.uint64(32)).astype(np.int64)
    totals = np.bincount(owner, counts, len(contexts))
    learned = np.flatnonzero(totals)
    all_kinds = np.bincount(owner[seen], minlength=len(contexts))
    seen_kinds = all_kinds[learned]
    context_logs, pair_logs = np.full(len(contexts), UNSEEN, np.uint16), np.full(len(pairs), UNSEEN, np.uint16)
    with TemporaryDirectory() as folder:
        trie = PairTrie.write(
            folder, contexts[learned], np.concatenate(([0], np.cumsum(seen_kinds))), pairs[seen] & np.uint64(0xFFFFFFFF),
            np.log10(DISCOUNT * seen_kinds / totals[learned]), np.log10((counts[seen] - DISCOUNT) / totals[owner[seen]]))
        places = trie.contexts(contexts)
        context_logs[places >= 0] = trie.context_logs[places[places >= 0]]
        asked = np.flatnonzero(places[owner] >= 0)
        found = trie.successors(places[owner[asked]], pairs[asked] & np.uint64(0xFFFFFFFF))
        pair_logs[asked[found >= 0]] = trie.successor_logs[found[found >= 0]]
        del trie
    part = np.flatnonzero(_find(large.keys, contexts) >= 0)
    return Found(totals.astype(np.uint32)[context], context_logs[context], pair_logs[pair],
                 (contexts[part], totals[part].astype(np.int64), all_kinds[part]))


def _answer(table: pa.Table, large: Large) -> pa.Table:
    """For each batch that asks a shard, what ``Found`` holds of its contexts and steps. One
    more row has the keys, occurrences and kinds of successor of parts of large contexts.

    Contexts are hashes, so their remainders deal them out evenly. One remainder is looked up
    at a time, which bounds the memory that the sums, the trie and the searches need."""
    contexts, kinds = _joined_gaps(table["contexts"]), _joined(table["kinds"], np.uint32)
    following, counts = _joined(table["following"], np.uint32), _joined(table["counts"], np.uint32)
    totals, context_logs, pair_logs = np.empty(len(contexts), np.uint32), np.empty(len(contexts), np.uint16), np.empty(len(following), np.uint16)
    parts, portions = [], len(following) // LOOKED_UP + 1
    for portion in range(portions):
        own = contexts % np.uint64(portions) == portion
        steps = np.repeat(own, kinds)
        found = _look_up(contexts[own], kinds[own], following[steps], counts[steps], large)
        totals[own], context_logs[own], pair_logs[steps] = found[:3]
        parts.append(found.parts)
    sizes = np.array([_length(part) // 8 for part in table["contexts"].to_pylist()])
    ends = np.cumsum(sizes)[:-1]
    pair_ends = np.append(0, np.cumsum(kinds, dtype=np.int64))[ends]
    columns = [[*(_planes(part) for part in np.split(values, cuts)), np.concatenate(of_parts).tobytes()] for values, cuts, of_parts in zip(
        (totals, context_logs, pair_logs), (ends, ends, pair_ends), zip(*parts))]
    return pa.table([pa.array([*table["shard"].to_pylist(), 0], pa.int32()), pa.array([*table["batch"].to_pylist(), PARTS], pa.int64()),
                     *(pa.array(column, pa.binary()) for column in columns)], _arrow(_ANSWERED))


class Joined(NamedTuple):
    """For each part of a large context, in the order of ``Large.keys``: how often the context
    occurs in training, the share of it in the part, and what it hands out to all words."""

    totals: np.ndarray
    shares: np.ndarray
    handed_out: np.ndarray


def _join_parts(rows: list, large: Large) -> Joined:
    totals, kinds = np.zeros(len(large.keys)), np.zeros(len(large.keys))
    for row in rows:
        places = _find(large.keys, np.frombuffer(row.totals, np.uint64))
        totals[places], kinds[places] = np.frombuffer(row.context_logs, np.int64), np.frombuffer(row.pair_logs, np.int64)
    whole, all_kinds = (np.bincount(large.owners, values, len(large.contexts))[large.owners] for values in (totals, kinds))
    known = np.maximum(whole, 1)
    return Joined(whole, totals / known, np.where(whole > 0, DISCOUNT * all_kinds / known, 1.0))


def _probability(codes: np.ndarray, unseen: float) -> np.ndarray:
    return np.where(codes == UNSEEN, unseen, 10.0 ** (codes * -STEP))


def _score(texts: Texts, answers: pa.Table, model: Model, large: Large, joined: Joined) -> pa.Table:
    """A row per text: its id, words, words known from training, and the logarithms of its
    words' plain estimates and of its probability."""
    steps, answers = _steps(texts, model, large), answers.sort_by("shard")
    totals, kept = _joined(answers["totals"], np.uint32), _probability(_joined(answers["pair_logs"], np.uint16), 0.0)
    handed_out = _probability(_joined(answers["context_logs"], np.uint16), 1.0)
    part = _find(large.keys, steps.contexts)
    shares = np.ones(len(part))
    shares[part >= 0], handed_out[part >= 0] = joined.shares[part[part >= 0]], joined.handed_out[part[part >= 0]]
    counts = np.append(np.zeros(len(texts.words), np.int64), model.ends)
    whole = np.zeros(len(large.contexts))
    whole[large.owners] = joined.totals
    for words, known in ((steps.contexts, totals), (large.contexts, whole), (model.frequent, model.frequent_counts)):
        place = _find(words, texts.words)
        counts[:-1][place >= 0] = known[place[place >= 0]]
    single = model.single(counts)
    logs = np.log10(kept * shares[steps.context] + handed_out[steps.context] * single[steps.following])
    text, filled = np.repeat(np.arange(len(texts.ids)), texts.sizes), texts.sizes > 0
    first = np.full(len(texts.ids), len(texts.words))
    first[filled] = texts.places[(np.cumsum(texts.sizes) - texts.sizes)[filled]]
    known, plain, score = (np.bincount(text, values, len(texts.ids)) for values in (
        counts[texts.places] > 0, np.log10(counts + ADDED)[texts.places], logs[steps.taken]))
    return pa.table([texts.ids, texts.sizes.astype(float), known, plain, score + np.log10(single[first])], ["doc_id", *_SUMS])


def score_documents(documents: DataFrame, train: Column) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from the documents for which ``train`` is true. Tokens are the words,
    with A-Z as a-z, and one end per text; null texts are empty. ``n_known`` counts tokens
    found in training. ``score`` is the base-10 logarithm of the text's probability;
    ``base_score`` is that of single tokens with ``ADDED`` to each count. Rows that repeat a
    doc_id are read as one text after the other and each show its figures; a row without
    doc_id is not learned from and has no scores. Only doc_id and text, and what ``train``
    needs, are read.
    """
    checkpoint_dir(documents.sparkSession)
    marked = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.coalesce(train, F.lit(False)).alias("train"))
    packed = stored(marked.where(F.col("doc_id").isNotNull()).mapInArrow(_pack, _PACKED), "zstd")
    size, ends, batches = packed.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.coalesce(F.sum("learned"), F.lit(0)), F.count("*")).first()
    model = _read_model(packed, ends)
    large = _large_contexts(packed, batches, model)
    answers = stored(packed.mapInArrow(_ask(math.ceil((size + 1) / SHARD_TEXT), model, large), _ASKED)
                     .groupBy("shard").applyInArrow(lambda table: _answer(table, large), _ANSWERED), "zstd")
    joined = _join_parts(answers.where(F.col("batch") == PARTS).collect(), large)

    def score(texts, answers):
        return _score(Texts.of(texts.to_pylist()[0]), answers, model, large, joined)

    sums = (packed.groupBy("batch").cogroup(answers.where(F.col("batch") != PARTS).groupBy("batch"))
            .applyInArrow(score, "doc_id long, " + ", ".join(f"{name} double" for name in _SUMS))
            .groupBy("doc_id").agg(*[F.sum(name).alias(name) for name in _SUMS])).checkpoint()

    rows = marked.select("doc_id").join(sums, "doc_id", "left")
    tokens = F.col("words") + 1
    return rows.select(
        "doc_id", tokens.cast("bigint").alias("n_tokens"), (F.col("known") + int(ends > 0)).cast("bigint").alias("n_known"),
        F.lit(model.total).cast("bigint").alias("train_tokens"),
        (F.col("plain") + math.log10(ends + ADDED) - tokens * math.log10(model.total + ADDED * (model.distinct + 1))).alias("base_score"),
        "score")
