"""Log probabilities of documents under a language model trained on part of them.

The model reads a text word by word. A word is either taken from the list of words of the training texts or
spelled in subword ids by a causal self-attention model (see ``attention``); which class of words comes next
depends on the context in both cases. The probabilities of the two ways add up.

Training covers all training texts: the word list, and the tables of ids and of which id follows which class,
are counts over every one. The attention weights learn from every window of every text, each once: the windows are
dealt over a few rounds, every task learns on its own, and the weights are averaged after each round.

Texts are turned once into blocks: the subword ids of distinct words and, for each text, the numbers of its
words. Blocks are files that tasks read one at a time, so memory does not depend on how many a task has. Each block
looks up its distinct words in the word counts, so words cross the network once a block, not once a text.

Defined cases: a NULL text counts as empty and consists of its end only; a document with a NULL id belongs to
the training texts; repeated rows are scored alike; an empty table gives no rows; without training texts, all
words are unknown and every id is about equally likely.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from xxhash import xxh3_64_intdigest

from lendwise.llm import attention
from lendwise.llm.storage import open_random, write_whole
from lendwise.llm.subwords import group_batches, load_tokenizer, piece_table, tokenizer_path
from lendwise.llm.words import copy_texts
from lendwise.sources.files import read_table
from lendwise.workspace import Workspace

BLOCK_BYTES = 4 << 20
#: Rounds of learning, over which the windows are dealt.
ROUNDS = 2
CLASS_ROUNDS = 2
#: Share of words taken from the word list if they are in it.
LISTED = 0.7


#: Ranges of word hashes, each of which is counted by itself.
WORD_RANGES = 256
#: Tasks that share the blocks, at most, and numbers of their arrays that are added up together.
LEARNING_TASKS, SUM_PART = 256, 1 << 15

_WORDS = "block long, file string, word_range int, hashes array<bigint>, taught array<int>"


def _spell(words: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of distinct words, each with a space before it, and how many each has; the empty word is the end of a text."""
    tokenizer = load_tokenizer(path)
    apart = pc.and_(pc.equal(pc.utf8_trim_whitespace(words), words), pc.greater(pc.binary_length(words), 0))
    known = piece_table(path).encode(words.filter(apart))
    apart = apart.to_numpy(zero_copy_only=False)
    # White space of other kinds at a word's edge would join the tokenizer's line breaks.
    odd = [tokenizer.encode(" " + word, add_special_tokens=False).ids if word else [tokenizer.get_vocab_size() - 1]
           for word in words.filter(pa.array(~apart)).to_pylist()]
    order = np.empty(len(words), np.int64)
    order[apart] = np.arange(len(known))
    order[~apart] = len(known) + np.arange(len(odd))
    every = pa.concat_arrays([known, pa.array(odd, known.type)]).take(pa.array(order))
    return every.flatten().to_numpy(), pc.list_value_length(every).to_numpy()


def _write_blocks(batches: Iterator[pa.RecordBatch], folder: str, path: str) -> Iterator[pa.RecordBatch]:
    """Store columns key, held_out, text as blocks; the last word of every text is its end, an empty string.

    Returns the hashes of each block's distinct words, by range, and how often its training texts have them.
    """
    limits = np.arange(1, WORD_RANGES, dtype=np.uint64) * np.uint64((1 << 64) // WORD_RANGES)
    for number, group in enumerate(group_batches(batches, 2, BLOCK_BYTES)):
        split = pc.ascii_split_whitespace(pc.ascii_lower(copy_texts(group.column(2))))
        coded = pa.concat_arrays([pa.array([""], pa.large_string()), split.flatten()]).dictionary_encode()
        numbers = coded.indices.to_numpy()[1:]
        offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
        filled = numbers > 0  # white space at a text's ends leaves an empty string there
        ends = np.concatenate([[0], np.cumsum(filled)])[offsets[1:]]
        numbers = np.insert(numbers[filled], ends, 0)
        sizes = np.diff(ends, prepend=0) + 1
        held_out = group.column(1).to_numpy(zero_copy_only=False).astype(bool)

        hashes = np.fromiter((xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
        order = np.argsort(hashes)  # words are numbered by hash, so that each range is a run of them
        numbers, hashes = np.argsort(order)[numbers], hashes[order]
        taught = np.bincount(numbers[np.repeat(~held_out, sizes)], minlength=len(hashes))
        ids, id_counts = _spell(coded.dictionary.take(pa.array(order)), path)

        block = TaskContext.get().partitionId() << 32 | number
        file = f"{folder}/{block}-{uuid.uuid4().hex}.arrow"  # of its own for every attempt of a task
        row = [group.column(0), pa.array(held_out), *(pa.array(x.astype(np.int32)) for x in (sizes, numbers, ids, id_counts))]
        stored = pa.record_batch([pa.ListArray.from_arrays([0, len(x)], x) for x in row],
                                 ["keys", "held_out", "sizes", "words", "ids", "id_counts"])
        with write_whole(file) as out:
            with pa.ipc.new_stream(out, stored.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(stored)
        starts = np.concatenate([[0], np.searchsorted(hashes, limits), [len(hashes)]]).astype(np.int32)
        lists = [pa.ListArray.from_arrays(starts, x) for x in (hashes.view(np.int64), taught.astype(np.int32))]
        yield pa.record_batch([pa.array(np.full(WORD_RANGES, block)), pa.array([file] + [None] * (WORD_RANGES - 1), pa.string()),
                               pa.array(np.arange(WORD_RANGES, dtype=np.int32)), *lists],
                              ["block", "file", "word_range", "hashes", "taught"])


def _count_range(rows: pa.Table) -> pa.Table:
    """Training counts of one range's words for every block that has them, and the range's totals, in its first row."""
    hashes, taught = (rows.column(name).combine_chunks() for name in ("hashes", "taught"))
    _, words = np.unique(hashes.flatten().to_numpy(), return_inverse=True)
    counts = np.bincount(words, taught.flatten().to_numpy()).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(hashes).to_numpy())]).astype(np.int32)
    once = lambda total: pa.array(np.append(total, np.zeros(len(rows) - 1, np.int64)))
    return pa.table([*(rows.column(name) for name in ("block", "file", "word_range")), pa.ListArray.from_arrays(starts, counts[words]),
                     once(counts.sum()), once((counts > 0).sum())], ["block", "file", "word_range", "counts", "tokens", "distinct"])


def _count_words(words: DataFrame, work: Workspace) -> tuple[DataFrame, dict[str, int]]:
    """Training counts of each block's distinct words, by range, and totals of the training texts."""
    counted = work.materialize(words.groupBy("word_range").applyInArrow(
        _count_range, "block long, file string, word_range int, counts array<bigint>, tokens long, distinct long"), "word-counts")
    totals = counted.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("tokens", "distinct")]).first()
    return counted.select("block", "file", "word_range", "counts"), totals.asDict()


class _Ids:
    """A block's texts as subword ids: inputs, targets and the number of the text at each place."""

    def __init__(self, block: dict, end: int):
        lengths = block["id_counts"][block["words"]]
        self.word_starts = np.cumsum(lengths, dtype=np.int64) - lengths
        first = (np.cumsum(block["id_counts"], dtype=np.int64) - block["id_counts"])[block["words"]]
        self.targets = block["ids"][np.repeat(first - self.word_starts, lengths) + np.arange(lengths.sum())]
        self.inputs = np.concatenate([[end], self.targets[:-1]])
        text_of_word = np.repeat(np.arange(len(block["sizes"]), dtype=np.int32), block["sizes"])
        self.texts = np.repeat(text_of_word, lengths)

    def teaching(self, held_out: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        used = ~held_out[self.texts]
        return self.inputs[used], self.targets[used], self.texts[used]


def _read_block(file: str) -> dict:
    """Arrays of one block."""
    with open_random(file) as source, pa.ipc.open_stream(source) as stream:
        row = stream.read_next_batch()
    return {name: row.column(name)[0].values if name == "keys" else row.column(name)[0].values.to_numpy(zero_copy_only=False)
            for name in row.schema.names}


def _sum_over_blocks(blocks: DataFrame, kind: str, size: int, total: Callable[[Iterator[tuple[int, dict]]], np.ndarray]) -> np.ndarray:
    """Sum of the arrays of ``size`` numbers (``int`` or ``double``) that ``total`` makes of each task's numbered blocks.

    The size is fixed by the vocabulary or the model, so the result fits the driver at any scale.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]  # names of files
        values = total((row["block"], _read_block(row["file"])) for row in rows) if rows else np.empty(0)
        for at in range(0, len(values), SUM_PART):
            part = pa.array(values[at:at + SUM_PART], pa.int32() if kind == "int" else pa.float64())
            yield pa.record_batch([pa.array([at]), pa.ListArray.from_arrays([0, len(part)], part)], ["place", "part"])

    def add(rows: pa.Table) -> pa.Table:
        parts = rows.column("part").combine_chunks()
        added = pa.array(parts.flatten().to_numpy().reshape(len(parts), -1).sum(axis=0))
        return pa.table([rows.column("place")[:1], pa.ListArray.from_arrays([0, len(added)], added)], ["place", "part"])

    found = (blocks.mapInArrow(task, f"place long, part array<{kind}>").groupBy("place")
             .applyInArrow(add, f"place long, part array<{'long' if kind == 'int' else kind}>").toArrow())
    summed = np.zeros(size)
    for place, part in zip(found.column("place").to_pylist(), found.column("part")):
        summed[place:place + len(part)] = part.values.to_numpy()
    return summed


class TextModel:
    """Everything that scoring needs; about 15 MB, whatever the size of the training texts."""

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        self.size = tokenizer.get_vocab_size()
        self.end = self.size - 1
        space = tokenizer.encode(" a", add_special_tokens=False).tokens[0][0]
        self.opens = np.array([tokenizer.id_to_token(i)[:1] == space for i in range(self.size)])
        self.opens[self.end] = True
        self.weights = attention.new_weights()

    def fit(self, blocks: DataFrame) -> None:
        end, size = self.end, self.size

        def count_ids(task: Iterator[tuple[int, dict]]) -> np.ndarray:
            return sum(np.bincount(_Ids(b, end).teaching(b["held_out"])[1], minlength=size) for _, b in task)

        counts = _sum_over_blocks(blocks, "int", size, count_ids)
        classes, opening = attention.assign_classes(counts, self.opens)
        for turn in range(CLASS_ROUNDS + 1):
            def count_follows(task: Iterator[tuple[int, dict]], classes: np.ndarray = classes) -> np.ndarray:
                follows = np.zeros(attention.CLASSES * size, np.int32)
                for _, b in task:
                    inputs, targets, _ = _Ids(b, end).teaching(b["held_out"])
                    follows += np.bincount(classes[inputs].astype(np.int64) * size + targets, minlength=len(follows)).astype(np.int32)
                return follows

            follows = _sum_over_blocks(blocks, "int", attention.CLASSES * size, count_follows).reshape(attention.CLASSES, size)
            if turn < CLASS_ROUNDS:
                classes, opening = attention.group_by_context(counts, self.opens, follows)
        self.tables = attention.Tables(classes, opening, follows)
        for turn in range(ROUNDS):
            self._teach(blocks, turn)

    def _teach(self, blocks: DataFrame, turn: int) -> None:
        """One round: every task learns from its own windows; weights are averaged by the steps taken."""
        model = blocks.sparkSession.sparkContext.broadcast(self)

        def learn(task: Iterator[tuple[int, dict]]) -> np.ndarray:
            known = model.value
            trainer = attention.Trainer(known.weights, known.tables)
            for number, b in task:
                trainer.learn(*_Ids(b, known.end).teaching(b["held_out"]), turn, ROUNDS, seed=number)
            flat = np.concatenate([w.reshape(-1) for w in trainer.weights.values()])
            return np.append(flat, 1.0) * trainer.steps

        length = sum(w.size for w in self.weights.values())
        summed = _sum_over_blocks(blocks, "double", length + 1, learn)
        if not summed[length]:
            return
        flat, at = (summed / summed[length]).astype(np.float32), 0
        for name, old in self.weights.items():
            self.weights[name] = flat[at:at + old.size].reshape(old.shape)
            at += old.size

    def score(self, block: dict, tokens: int, distinct: int) -> tuple[np.ndarray, ...]:
        """Per text: tokens, known tokens, and log10 probability by word counts alone and by the model."""
        counts = block["counts"][block["words"]].astype(float)
        starts = np.cumsum(block["sizes"]) - block["sizes"]
        alone = np.log10((counts + 1) / (tokens + distinct + 1))
        ids = _Ids(block, self.end)
        logs, opens = attention.score_ids(self.weights, self.tables, ids.inputs, ids.targets, ids.texts)
        first = ids.targets[ids.word_starts]
        spelled = attention.score_words(logs, opens, ids.word_starts, first == self.end)
        # A listed word is as likely as its class of first ids, times its share of the class's words.
        last = self.tables.classes[ids.inputs[ids.word_starts]]
        of_class = logs[ids.word_starts] - self.tables.member_logs[last, first] - opens[ids.word_starts]
        listed = np.exp(of_class) * counts / np.maximum(self.tables.class_counts[self.tables.classes[first]], 1)
        model = np.log10(LISTED * listed + (1 - LISTED) * np.exp(spelled.astype(float)) + 1e-300)
        total = lambda x: np.add.reduceat(x, starts)
        return block["sizes"].astype(np.int64), total((counts > 0).astype(np.int64)), total(alone), total(model)


def score_texts(docs: DataFrame, key: str, held_out: Column, path: str) -> DataFrame:
    """Score the ``text`` of all rows with a model trained on those that are not ``held_out``.

    Returns ``key``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.
    """
    work = Workspace(docs.sparkSession, name="text-scores")
    kind = docs.schema[key].dataType.simpleString()

    texts = docs.select(F.col(key).alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    words = work.materialize(texts.mapInArrow(partial(_write_blocks, folder=work.path("blocks"), path=path), _WORDS), "words")
    counts, totals = _count_words(words, work)
    blocks = words.filter("file IS NOT NULL").select("block", "file")
    tasks = min(LEARNING_TASKS, max(1, blocks.count()))
    model = TextModel(path)
    model.fit(work.materialize(blocks, "files").repartition(tasks, "block").sortWithinPartitions("block"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(rows: pa.Table) -> pa.Table:
        """Scores of one block's texts, with the counts of its words in ``rows``."""
        rows = rows.sort_by("word_range").combine_chunks()
        block = _read_block(rows.column("file")[0].as_py())
        block["counts"] = rows.column("counts").combine_chunks().flatten().to_numpy()
        n_tokens, n_known, alone, scores = shared.value.score(block, totals["tokens"], totals["distinct"])
        return pa.table([block["keys"], pa.array(block["held_out"]), pa.array(n_tokens), pa.array(n_known),
                         pa.array(np.full(len(n_tokens), totals["tokens"], np.int64)), pa.array(alone), pa.array(scores)],
                        [key, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return counts.groupBy("block").applyInArrow(
        score, f"{key} {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; one in seven, by the checksum of its id, is held out of the training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(docs, "doc_id", held_out, tokenizer_path())
