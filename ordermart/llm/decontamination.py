"""Finding the training documents that hold items of a benchmark.

The items are indexed for BM25, and every passage of every document is a query. Items are indexed in
segments that are no longer than the overlap of two passages, so some passage holds a copied segment
whole. A partial copy may score low, so an index of the items' runs of words retrieves every other item
that could pass. Each item retrieved is then verified, question and answer apart, against the words
around the passage. Case, punctuation and spacing never matter. The corpus is not shuffled.

A benchmark that measures more than one index may hold is taken in shares, with a pass over the corpus
for each. Tasks build the indexes, weighted by counts over all items, into the shared folder. A scanning
task reads one from there through Arrow, so that folder must be mounted, HDFS, S3 or GCS.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slice_batches,
)
from ordermart.llm.bm25 import Bm25Index, CollectionStats
from ordermart.llm.documents import select_id_and_text, row_key, text_hash
from ordermart.llm.shared_runs import NgramIndex
from ordermart.llm.words import split_words
from ordermart.operators.joins import broadcast_if_small
from ordermart.sources.scratch import scratch_dir, materialize_to_parquet

PASSAGE_WORDS, SEGMENT_WORDS = 96, 32
# The item text that one index is built from; the index is about ten times as large.
INDEX_BYTES = 8 << 20

_STRIDE = PASSAGE_WORDS - SEGMENT_WORDS
_LEAK_METRICS = ("retrieval_score", "question_overlap", "answer_overlap")
_PIECE_BYTES = 1 << 20


@dataclass(frozen=True)
class LeakThresholds:
    """When an item counts as leaked.

    The overlap of a question or answer is the share of its words that lie in runs of ``run_words``
    words which the document has too. An item has leaked if both overlaps reach ``min_overlap``, if
    the question alone reaches ``verbatim_overlap``, or if the document has ``long_run_words`` of its
    words in a row. Items with fewer than ``min_item_words`` words turn up in any corpus by chance,
    and are never reported. Passages that reach ``min_score``, a share of a segment's full BM25 score,
    are verified first; a lower score hides no leak.
    """

    min_score: float = 0.6
    run_words: int = 3
    min_overlap: float = 0.6
    verbatim_overlap: float = 0.8
    min_item_words: int = 6
    long_run_words: int = 13


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakThresholds = LeakThresholds(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """A row per input row and item in it: ``doc_id``, ``text_hash``, ``item_id``, score and overlaps.

    ``items`` has ``item_id``, ``question`` and ``answer``. An item with only one of them is read as a
    completion task, whose answer is the last quarter of its words. Null or empty texts, on either
    side, match nothing, and neither does an empty table. Null ids are passed on, repeated items count
    once, and repeated documents are each reported. A text of any length is searched to its end; of
    passages that tie on the score, the first is measured. Other columns are ignored.
    """
    items = items.select(
        "item_id", F.col("question").cast("string"), F.col("answer").cast("string")
    ).distinct()
    row_bytes = 16 + F.octet_length(F.concat_ws(" ", "item_id", "question", "answer"))
    passes = 1 + (items.agg(F.sum(row_bytes)).first()[0] or 0) // index_bytes
    share = F.pmod(F.xxhash64(*items.columns), F.lit(passes))
    texts = select_id_and_text(docs, text_hash().alias("text_hash"))
    columns = [
        "doc_id long",
        "text_hash long",
        f"item_id {items.schema['item_id'].dataType.simpleString()}",
    ]
    schema = ", ".join(columns + [f"{name} double" for name in _LEAK_METRICS])
    files = _build_index_files(
        materialize_to_parquet(items.withColumn("share", share)), rules
    )
    scans = [texts.mapInArrow(partial(_scan, file), schema) for file in files]
    return (
        reduce(DataFrame.unionByName, scans)
        if scans
        else docs.sparkSession.createDataFrame([], schema)
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakThresholds = LeakThresholds()
) -> DataFrame:
    """The rows in which ``find_leaks`` finds nothing, with all their columns."""
    leaking = find_leaks(docs, items, rules).select(
        F.struct("doc_id", "text_hash").alias("key")
    )
    rows = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    return rows.join(
        broadcast_if_small(materialize_to_parquet(leaking.distinct())),
        "key",
        "left_anti",
    ).select("row.*")


def _build_index_files(items: DataFrame, rules: LeakThresholds) -> list[str]:
    """Index each ``share`` of the items in a task. Gives the URIs of the stored indexes, a file for each."""

    def count_words(share: pa.Table) -> pa.Table:
        counts = _TokenizedItems(share, rules).word_counts()
        return counts.append_column("share", pa.repeat(share["share"][0], len(counts)))

    def build(share: pa.Table, words: pa.Table) -> pa.Table:
        finder = cloudpickle.dumps(
            _LeakFinder(share, rules, words, n_segments, n_words)
        )
        pieces = [
            finder[start : start + _PIECE_BYTES]
            for start in range(0, len(finder), _PIECE_BYTES)
        ]
        shares = pa.repeat(share["share"][0], len(pieces))
        return pa.table(
            {"share": shares, "number": np.arange(len(pieces)), "piece": pieces}
        )

    counted = "word binary, n_having long, n_opened long, n_words long, share long"
    counts = materialize_to_parquet(
        items.groupBy("share").applyInArrow(count_words, counted)
    )
    n_segments, n_words = counts.agg(F.sum("n_opened"), F.sum("n_words")).first()
    if not n_segments:
        return []
    overall = counts.groupBy("word").agg(F.sum("n_having").alias("n_having"))
    words = counts.select("share", "word").join(overall, "word")
    stored = "share long, number long, piece binary"
    folder = scratch_dir(items.sparkSession)
    indexes = (
        items.groupBy("share")
        .cogroup(words.groupBy("share"))
        .applyInArrow(build, stored)
    )
    indexes.write.mode("append").option("maxRecordsPerFile", 0).partitionBy(
        "share"
    ).parquet(folder)
    return sorted(items.sparkSession.read.schema(stored).parquet(folder).inputFiles())


def _scan(
    index_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(index_uri)
    with pq.ParquetFile(path, filesystem=file_system) as file:
        finder = cloudpickle.loads(
            b"".join(file.read().sort_by("number")["piece"].to_pylist())
        )
    return finder.leaks(batches)


class _TokenizedItems:
    """Some items, with their words as term numbers, cut into segments."""

    def __init__(self, items: pa.Table, rules: LeakThresholds):
        self._rules = rules
        self._item_ids = items["item_id"].combine_chunks()
        questions, answers = (
            items[name].fill_null("").combine_chunks()
            for name in ("question", "answer")
        )
        whole = pc.binary_join_element_wise(
            questions, answers, pa.scalar(" ", questions.type)
        )
        words, self._offsets = split_words(whole)
        lengths = np.diff(self._offsets)
        answer_lengths = np.diff(split_words(answers)[1])
        has_both = (0 < answer_lengths) & (answer_lengths < lengths)
        self._question_lengths = lengths - np.where(
            has_both, answer_lengths, lengths // 4
        )

        counted = words.value_counts()
        self._vocabulary = counted.field("values").take(
            np.argsort(-counted.field("counts").to_numpy())
        )
        self._terms = self._numbered(words)

        self._indexed = lengths >= max(rules.min_item_words, 1)
        n_segments = np.where(self._indexed, -(-lengths // SEGMENT_WORDS), 0)
        self._item_of = item = parent_indices(n_segments)
        self._segment_offsets = lengths_to_offsets(n_segments)
        self._segment_lengths = (
            lengths[item] + concat_ranges(0, n_segments)
        ) // n_segments[item]
        self._segment_terms = self._terms[np.repeat(self._indexed, lengths)]

    def word_counts(self) -> pa.Table:
        """For each word, how many segments have it, how many open with it, and how often it is in them."""
        terms = self._segment_terms
        lengths = self._segment_lengths
        n_terms = len(self._vocabulary)
        occurrences = {
            "n_having": np.unique(parent_indices(lengths) * n_terms + terms) % n_terms,
            "n_opened": terms[lengths_to_offsets(lengths)[:-1]],
            "n_words": terms,
        }
        counts = {
            name: np.bincount(found, minlength=n_terms)
            for name, found in occurrences.items()
        }
        return pa.table({"word": self._vocabulary.cast(pa.binary()), **counts})

    def _numbered(self, words: pa.Array) -> np.ndarray:
        return (
            pc.index_in(words, self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )


class _LeakFinder(_TokenizedItems):
    """The indexed items of one share. ``words``, ``n_segments`` and ``n_words`` are counted over all shares."""

    def __init__(
        self,
        items: pa.Table,
        rules: LeakThresholds,
        words: pa.Table,
        n_segments: int,
        n_words: int,
    ):
        super().__init__(items, rules)
        terms = self._segment_terms
        lengths = np.diff(self._offsets)
        n_terms = len(self._vocabulary)
        by_term = np.argsort(self._numbered(words["word"].cast(pa.large_binary())))
        totals = CollectionStats(
            n_segments, n_words / n_segments, words["n_having"].to_numpy()[by_term]
        )
        self._index = (
            Bm25Index(terms, self._segment_lengths, n_terms, totals)
            if len(terms)
            else None
        )
        self._runs = NgramIndex(
            terms, lengths * self._indexed, min(rules.run_words, rules.long_run_words)
        )
        self._least_shared_words = np.floor(
            np.minimum(
                rules.min_overlap * lengths,
                rules.verbatim_overlap * self._question_lengths,
            )
        )

    def leaks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            if self._index and (found := self._verified(batch["text"])):
                rows, items = map(list, zip(*found))
                ids = [
                    batch["doc_id"].take(rows),
                    batch["text_hash"].take(rows),
                    self._item_ids.take(items),
                ]
                measures = map(list, zip(*found.values()))
                yield pa.record_batch(
                    [*ids, *measures],
                    ["doc_id", "text_hash", "item_id", *_LEAK_METRICS],
                )

    def _verified(
        self, texts: pa.Array
    ) -> dict[tuple[int, int], tuple[float, float, float]]:
        """For each text and leaked item, by number, the measures of the best-scoring passage that shows it."""
        words, offsets = split_words(texts)
        terms, rules = self._numbered(words), self._rules
        n_passages = np.maximum(1, -((SEGMENT_WORDS - np.diff(offsets)) // _STRIDE))
        row_of = parent_indices(n_passages)
        starts = offsets[row_of] + _STRIDE * concat_ranges(0, n_passages)
        lengths = np.minimum(PASSAGE_WORDS, offsets[row_of + 1] - starts)
        passages, segments, scores = self._index.search(
            terms[concat_ranges(starts, lengths)], lengths, rules.min_score
        )

        def around(passage: np.ndarray, item: int) -> tuple[np.ndarray, np.ndarray]:
            row = row_of[passage]
            margin = len(self._terms_of(item))
            first = starts[passage] - margin
            stop = starts[passage] + PASSAGE_WORDS + margin
            return np.maximum(offsets[row], first), np.minimum(offsets[row + 1], stop)

        def verify(passage: int, item: int, score: float) -> None:
            pair = int(row_of[passage]), item
            if pair not in found and (
                overlaps := self._leaked(item, terms[slice(*around(passage, item))])
            ):
                found[pair] = (round(float(score), 9), *overlaps)

        found = {}
        for match in np.lexsort((passages, -scores.round(9))):
            verify(passages[match], int(self._item_of[segments[match]]), scores[match])

        for row, item in self._suspects(terms, np.diff(offsets)):
            if (row, item) in found:
                continue
            text = terms[offsets[row] : offsets[row + 1]]
            shared = offsets[row] + self._runs.shared_starts(text, self._terms_of(item))
            passages = np.arange(*np.searchsorted(row_of, [row, row + 1]))
            before, up_to_end = np.searchsorted(shared, around(passages, item))
            passages, segments = passages[before < up_to_end], np.arange(
                *self._segment_offsets[item : item + 2]
            )
            queries = (
                terms[starts[passage] :][: lengths[passage]] for passage in passages
            )
            scores = np.array(
                [self._index.scores(query, segments).max() for query in queries]
            )
            for match in np.lexsort((passages, -scores.round(9))):
                verify(passages[match], item, scores[match])
        return found

    def _terms_of(self, item: int) -> np.ndarray:
        return self._terms[self._offsets[item] : self._offsets[item + 1]]

    def _suspects(
        self, terms: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Each text and item that share enough for a leak, were it all in one place."""
        least_runs = self._rules.long_run_words - self._runs.run_words + 1
        for rows, items, n_runs, n_words in self._runs.search(terms, lengths):
            enough = (n_runs >= least_runs) | (
                n_words >= self._least_shared_words[items]
            )
            yield from zip(rows[enough].tolist(), items[enough].tolist())

    def _leaked(self, item: int, terms: np.ndarray) -> tuple[float, float] | None:
        """The overlaps of the item's question and answer with ``terms``, if it has leaked into them."""
        wanted = self._terms_of(item).tolist()
        text = terms.tolist()
        rules = self._rules
        parts = np.split(
            _ngram_overlap_mask(wanted, text, rules.run_words),
            [self._question_lengths[item]],
        )
        question, answer = (float(part.sum() / max(len(part), 1)) for part in parts)
        overlapping = (
            min(question, answer) >= rules.min_overlap
            or question >= rules.verbatim_overlap
        )
        return (
            (question, answer)
            if overlapping
            or _ngram_overlap_mask(wanted, text, rules.long_run_words).any()
            else None
        )


def _ngram_overlap_mask(item: list[int], text: list[int], run_words: int) -> np.ndarray:
    """Marks the words of ``item`` that lie in a run of ``run_words`` words which ``text`` has too."""
    runs_of_text = set(zip(*(text[skipped:] for skipped in range(run_words))))
    covered = np.zeros(len(item), bool)
    for start in range(len(item) - run_words + 1):
        if tuple(item[start : start + run_words]) in runs_of_text:
            covered[start : start + run_words] = True
    return covered
