"""How likely texts are under a language model of the corpus.

Tokens are words in lower case (A-Z only) and one end per text.  A suffix
tree predicts the next token from the last three; it knows words seen at least
twice one by one and all others as one symbol, whose words share its
probability.  Words and sequences grow with the corpus, so their counts are
never gathered: texts are packed into slices, slices send their distinct words
and sequences to buckets by hash, and each bucket answers with the sums over
the corpus.  Slices are stored by name, so they stay in place when answers are
joined to them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.storage import by_batch, saved, saved_by
from shelfstream.llm.suffix_tree import DEPTH, EVIDENCE, QUESTIONS, Places, log_probability, question
from shelfstream.llm.words import hash_words, row_slices

# Each slice sends a piece to each bucket, so small slices or buckets make many pieces.
SLICE_BYTES = 4 << 20
BUCKET_KEYS = 2_000_000
LEAST_COUNT = 2  # in training texts, for a word to be a symbol of its own
OTHER, END = np.uint64(0), np.uint64(1)


def score_language(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every row of ``docs`` by a model of those where ``held_out`` is not true.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` and ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (word frequencies with 0.1
    added) and ``score`` (the model), both as log10 probabilities.  A null or
    empty text has only its end.  Unseen words count as one further word.
    Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    flagged = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    slices = saved_by("slice", flagged.mapInArrow(
        _slices, f"slice string, doc_ids array<{kind}>, held array<boolean>, lengths array<int>, "
        "words binary, own binary, tokens binary, train_docs long, train_words long, n_words long, n_tokens long"), "language-scores")
    docs_seen, words_seen, distinct, n_places = (x or 0 for x in slices.agg(
        *map(F.sum, ("train_docs", "train_words", "n_words", "n_tokens"))).first())
    total = docs_seen + words_seen

    def own_words(batch: pa.RecordBatch) -> Iterator[tuple]:
        for k in range(batch.num_rows):
            yield batch.column("slice")[k].as_py(), _keys(batch.column("words")[k].as_py()), _unplaned(
                batch.column("own")[k].as_py(), np.int64)

    answers = _summed(slices.select("slice", "words", "own"), own_words, 0, distinct)
    seen, once, frequent, rest = np.sum([np.frombuffer(r[0]) for r in answers.where("slice is null").select(
        "sums").collect()] or [np.zeros(4)], axis=0)
    size = seen + bool(docs_seen)

    def unpacked(batch: pa.RecordBatch, k: int) -> tuple:
        """One slice: its words' counts, its places in the tree with their root probabilities, and later answers."""
        lengths = batch.column("lengths")[k].values.to_numpy().astype(np.int64)
        by_count = _by_count(_unplaned(batch.column("own")[k].as_py(), np.int64))
        tokens = by_count[_unplaned(batch.column("tokens")[k].as_py(), np.uint32)]
        sums: list[list[bytes]] = [[] for _ in range(QUESTIONS + 1)]
        for answer in batch.column("answers")[k].as_py():
            sums[answer["question"]].append(answer["sums"])
        n, *later = (np.concatenate([_unplaned(part, np.int64) for part in s] or [np.zeros(0, np.int64)]) for s in sums)
        symbols = np.where(n >= LEAST_COUNT, _keys(batch.column("words")[k].as_py()), OTHER)
        train = ~batch.column("held")[k].values.to_numpy(zero_copy_only=False)
        places, words, ends = _places(symbols[tokens], np.where(n >= LEAST_COUNT, n, rest)[tokens], lengths, train, docs_seen)
        root = (places.counts + 1) / (total + frequent + 2)
        return lengths, tokens, n, symbols, places, words, ends, root, later

    def joined() -> DataFrame:
        given = answers.where("slice is not null").groupBy("slice").agg(
            F.sort_array(F.collect_list(F.struct("question", "bucket", "sums"))).alias("answers"))
        return slices.select("slice", "doc_ids", "held", "lengths", "words", "own", "tokens").join(given, "slice", "left").withColumn(
            "answers", F.coalesce("answers", F.array().cast(given.schema["answers"].dataType)))

    for number in range(1, QUESTIONS + 1):
        def ask(batch: pa.RecordBatch, number=number) -> Iterator[tuple]:
            for k in range(batch.num_rows):
                *_, places, _, _, root, later = unpacked(batch, k)
                yield batch.column("slice")[k].as_py(), *question(places, root, later[:number - 1])

        answers = answers.unionByName(_summed(joined(), ask, number, n_places))

    def score(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for k in range(batch.num_rows):
            lengths, tokens, n, symbols, places, words, ends, root, later = unpacked(batch, k)
            n_all = total + 0.1 * (size + 1)
            base = np.log10((n + 0.1) / n_all)
            unseen = (once + 1) / (rest + once + 2)  # the share of rare words met for the first time
            within = np.log10(np.where(n > 0, n * (1 - unseen) / max(rest, 1), unseen))
            within[symbols != OTHER] = 0
            own = log_probability(places, root, later)
            doc = np.repeat(np.arange(len(lengths)), lengths)

            def summed(values: np.ndarray) -> np.ndarray:
                return np.bincount(doc, values, len(lengths))

            yield pa.RecordBatch.from_arrays([
                batch.column("doc_ids")[k].values, batch.column("held")[k].values,
                pa.array(lengths + 1), pa.array((summed(n[tokens] > 0) + (docs_seen > 0)).astype(np.int64)),
                pa.array(np.full(len(lengths), total, np.int64)),
                pa.array(summed(base[tokens]) + np.log10((docs_seen + 0.1) / n_all)),
                pa.array(summed(own[words] + within[tokens]) + own[ends]),
            ], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return joined().mapInArrow(by_batch(score), f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, "
                               "train_tokens long, base_score double, score double")


def _summed(slices: DataFrame, ask: Callable[[pa.RecordBatch], Iterator[tuple]], number: int, n_keys: int) -> DataFrame:
    """Each slice's sorted keys answered with the sums of their values over all slices.

    ``ask`` makes (slice, keys, values) of a batch of ``slices``.
    """
    buckets = n_keys // BUCKET_KEYS + 1
    evidence = number == QUESTIONS
    return saved(slices.mapInArrow(
        by_batch(lambda batch: _to_buckets(ask(batch), buckets)), "bucket int, slice string, keys binary, values binary"
    ).groupBy("bucket").applyInArrow(
        lambda table: _total(table, evidence), "slice string, bucket int, sums binary"
    ).withColumn("question", F.lit(number)), "language-scores")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of their slice's distinct words, which are sorted, with the words' counts in training texts.

    Words are numbered by these counts, as small numbers for frequent words compress best.
    """
    number = 0
    for batch in batches:
        for start, stop in row_slices(batch.column("text"), SLICE_BYTES):
            part = batch.slice(start, stop - start)
            found = hash_words(part.column("text"))
            words, tokens = np.unique(found.hashes, return_inverse=True)
            train = ~part.column("held_out").to_numpy(zero_copy_only=False)
            own = np.bincount(tokens[np.repeat(train, found.counts)], minlength=len(words))
            places = np.empty(len(words), np.uint32)
            places[_by_count(own)] = np.arange(len(words))
            number += 1
            row = (f"{TaskContext.get().partitionId()}-{number}", part.column("doc_id").to_pylist(), (~train).tolist(),
                   found.counts.tolist(), _steps(words), _planed(own.astype(np.int64)),
                   _planed(places[tokens]), int(train.sum()), int(own.sum()), len(words), len(tokens))
            kinds = (pa.string(), pa.list_(part.schema.field("doc_id").type), pa.list_(pa.bool_()), pa.list_(pa.int32()),
                     pa.binary(), pa.binary(), pa.binary(), *[pa.int64()] * 4)
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, kinds)],
                ["slice", "doc_ids", "held", "lengths", "words", "own", "tokens", "train_docs", "train_words",
                 "n_words", "n_tokens"])


def _to_buckets(asked: Iterator[tuple], buckets: int) -> Iterator[pa.RecordBatch]:
    """Cut each slice's sorted keys into ranges of equal width, one for each bucket; empty ones are left out."""
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
    for name, keys, values in asked:
        cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
        rows = [(i, name, _steps(keys[a:b]), _planed(_unsigned(values[a:b]))) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, (pa.int32(), pa.string(), pa.binary(), pa.binary()))],
            ["bucket", "slice", "keys", "values"])


def _total(table: pa.Table, evidence: bool) -> pa.Table:
    """One bucket: sums over all slices for each slice's keys, and a last row about the bucket.

    That row has the number of keys with any sum, with a sum of one and with at
    least ``LEAST_COUNT``, and what the keys below that sum up to.
    """
    keys = [_keys(k) for k in table.column("keys").to_pylist()]
    values = _signed(np.concatenate([_unplaned(v, np.int64) for v in table.column("values").to_pylist()]))
    distinct, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(inverse, values, len(distinct))
    sums = (sums >= EVIDENCE if evidence else sums).astype(np.int64)
    cuts = np.cumsum([0, *map(len, keys)])
    answers = [_planed(sums[inverse[a:b]]) for a, b in zip(cuts, cuts[1:])]
    about = np.array([(sums > 0).sum(), (sums == 1).sum(), (sums >= LEAST_COUNT).sum(),
                      sums[sums < LEAST_COUNT].sum()], float)
    return pa.table([pa.array([*table.column("slice").to_pylist(), None], pa.string()),
                     pa.array([table.column("bucket")[0].as_py()] * (len(answers) + 1), pa.int32()),
                     pa.array([*answers, about.tobytes()], pa.binary())], ["slice", "bucket", "sums"])


def _by_count(counts: np.ndarray) -> np.ndarray:
    """Where the largest count stands, the next one and so on."""
    return np.argsort(-counts, kind="stable")


def _unsigned(values: np.ndarray) -> np.ndarray:
    """0, -1, 1, -2 ... as 0, 1, 2, 3 ..., so that small negative numbers have few bytes too."""
    return (values << 1) ^ (values >> 63)


def _signed(values: np.ndarray) -> np.ndarray:
    return (values >> 1) ^ -(values & 1)


def _planed(values: np.ndarray) -> bytes:
    """Numbers compressed, all first bytes before all second bytes, which suits small or sorted numbers."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unplaned(data: bytes, kind: type) -> np.ndarray:
    size, n = np.dtype(kind).itemsize, int.from_bytes(data[:8], "little")
    planes = pa.decompress(memoryview(data)[8:], n * size, "zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, n).T).view(kind).ravel()


def _steps(keys: np.ndarray) -> bytes:
    """Sorted keys as bytes, by their distances."""
    return _planed(np.diff(keys, prepend=np.uint64(0)))


def _keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unplaned(data, np.uint64), dtype=np.uint64)


def _places(symbols: np.ndarray, counts: np.ndarray, lengths: np.ndarray, train: np.ndarray,
            docs_seen: int) -> tuple[Places, np.ndarray, np.ndarray]:
    """All texts in one row, ends before and after each; the places of its words and of its own end."""
    doc = np.repeat(np.arange(len(lengths)), lengths)
    words = np.arange(len(symbols)) + doc * (DEPTH + 1) + DEPTH
    ends = np.cumsum(lengths + DEPTH + 1) - 1
    n = int(lengths.sum()) + len(lengths) * (DEPTH + 1)
    places = Places(np.full(n, END), np.full(n, float(docs_seen)), np.ones(n, bool), np.repeat(train, lengths + DEPTH + 1))
    places.symbols[words], places.counts[words] = symbols, counts
    places.before[words] = places.before[ends] = False
    return places, words, ends
