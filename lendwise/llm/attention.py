"""A small causal self-attention language model over subword ids, in numpy.

Ids fall into classes of about equal frequency. Attention over the classes of the ids before it gives the
probabilities of an id's class; counts over the whole training text give the id within its class, by the
class before. Both parts are proper distributions, so scores are log probabilities of texts.

Long texts are cut into windows. A window scores ``SCORED`` ids, each once, and also sees the ``CONTEXT`` ids
before them, so that windows overlap. A mask keeps attention to earlier ids of the same text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CLASSES, WIDTH = 64, 16
SCORED, CONTEXT = 32, 16
BATCH_WINDOWS = 128
#: Weights stay within this distance of 0, so that exponentials cannot overflow.
LARGEST_WEIGHT = 1.5
LEARNING_RATE = 0.01


def assign_classes(counts: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of every id, and which classes hold ids that open a word; no class holds both kinds.

    Within a kind, ids are cut by falling frequency into parts of about equal frequency.
    """
    share = counts[opens].sum() / max(1, counts.sum())
    opening = int(np.clip(round(share * CLASSES), 1, CLASSES - 1))
    classes = np.empty(len(counts), np.uint8)
    for kind, first, parts in ((np.flatnonzero(opens), 0, opening), (np.flatnonzero(~opens), opening, CLASSES - opening)):
        order = kind[np.argsort(-counts[kind], kind="stable")]
        before = np.cumsum(counts[order]) - counts[order]
        classes[order] = first + np.minimum(parts - 1, before * parts // max(1, counts[order].sum()))
    return classes, np.arange(CLASSES) < opening


def group_by_context(counts: np.ndarray, opens: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes as in ``assign_classes``, but by the classes that ids come after.

    Very frequent ids keep a class of their own; the others are clustered by k-means.
    """
    context = np.sqrt(follows / np.maximum(1, counts)).T.astype(np.float32)
    opening = int(np.clip(round(counts[opens].sum() / max(1, counts.sum()) * CLASSES), 1, CLASSES - 1))
    classes = np.empty(len(counts), np.uint8)
    for kind, first, parts in ((np.flatnonzero(opens), 0, opening), (np.flatnonzero(~opens), opening, CLASSES - opening)):
        order = kind[np.argsort(-counts[kind], kind="stable")]
        alone = min(int((counts[order] * CLASSES > counts.sum()).sum()), max(0, parts - 2))
        classes[order[:alone]] = first + np.arange(alone)
        rest, parts = order[alone:], parts - alone
        centres, weight = context[rest[:8 * parts:8]].copy(), np.sqrt(counts[rest])
        for _ in range(12):
            nearest = (2 * context[rest] @ centres.T - (centres ** 2).sum(axis=1)).argmax(axis=1)
            share = np.eye(len(centres), dtype=np.float32)[nearest] * weight[:, None].astype(np.float32)
            total = share.sum(axis=0)
            centres[total > 0] = (share.T @ context[rest])[total > 0] / total[total > 0, None]
        classes[rest] = first + alone + nearest
    return classes, np.arange(CLASSES) < opening


class Tables:
    """What is counted over the whole training text.

    ``follows[c, i]`` is how often id i comes after an id of class c.
    """

    def __init__(self, classes: np.ndarray, opening: np.ndarray, follows: np.ndarray):
        self.classes, self.opening = classes, opening.astype(np.float32)
        self.class_counts = np.bincount(classes, follows.sum(axis=0), CLASSES)
        of_class = np.zeros((CLASSES, len(classes)))
        of_class[classes, np.arange(len(classes))] = 1
        pairs = follows @ of_class.T
        # Class after class, leaning on the classes' own frequency where counts are few.
        alone = (pairs.sum(axis=0) + 1) / (pairs.sum() + CLASSES)
        self.class_logs = np.log((pairs + 5 * alone) / (pairs.sum(axis=1, keepdims=True) + 5)).astype(np.float32)
        single = follows.sum(axis=0) + 0.1
        single /= (of_class @ single)[classes]
        self.member_logs = np.log((follows + 5 * single) / (pairs[:, classes] + 5)).astype(np.float32)


def new_weights(seed: int = 0) -> dict[str, np.ndarray]:
    draw = np.random.default_rng(seed)
    shapes = {"query": (CLASSES, WIDTH), "key": (CLASSES, WIDTH), "value": (CLASSES, WIDTH), "out": (WIDTH, CLASSES)}
    weights = {name: draw.normal(0, 0.3, shape).astype(np.float32) for name, shape in shapes.items()}
    return weights | {"distance": np.zeros(SCORED + CONTEXT, np.float32)}


#: How far each scored place is from each place in sight; negative for later ones.
_AWAY = CONTEXT + np.arange(SCORED)[:, None] - np.arange(CONTEXT + SCORED)[None, :]


def cut_windows(inputs: np.ndarray, targets: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over a row of texts: classes in sight, targets to score, and text numbers (-1: padding)."""
    count = -(-len(inputs) // SCORED)
    after = count * SCORED - len(inputs)
    pad = lambda x, fill: np.pad(x, (CONTEXT, after), constant_values=fill)
    sight = np.arange(count)[:, None] * SCORED + np.arange(CONTEXT + SCORED)
    return pad(inputs, 0)[sight], pad(targets, 0)[sight[:, CONTEXT:]], pad(texts, -1)[sight]


def _attend(weights: dict, classes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Query, key, value, unscaled shares of attention, their totals, and what attention returns."""
    query, key, value = weights["query"][classes[:, CONTEXT:]], weights["key"][classes], weights["value"][classes]
    shares = query @ key.transpose(0, 2, 1)
    np.exp(shares, out=shares)
    shares *= np.exp(weights["distance"][np.maximum(_AWAY, 0)]) * (_AWAY >= 0)
    several = np.flatnonzero(texts[:, 0] != texts[:, -1])
    shares[several] *= texts[several, CONTEXT:, None] == texts[several, None, :]
    totals = shares.sum(axis=2, keepdims=True)
    return query, key, value, shares, totals, shares @ value / totals


def _class_odds(weights: dict, tables: Tables, last: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Chances of the next class, up to a common factor."""
    odds = seen.reshape(-1, WIDTH) @ weights["out"]
    odds += tables.class_logs[last.reshape(-1)]
    return np.exp(odds, out=odds)


def score_ids(weights: dict, tables: Tables, inputs: np.ndarray, targets: np.ndarray,
              texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Natural log probabilities at each place, given the ``inputs`` up to it in its text.

    First that of the id in ``targets``, then that of any id which opens a word.
    """
    classes, wanted, texts = cut_windows(tables.classes[inputs], targets, texts)
    logs, opens = np.empty(wanted.shape, np.float32), np.empty(wanted.shape, np.float32)
    sums = np.stack([np.ones(CLASSES, np.float32), tables.opening], axis=1)
    for at in range(0, len(classes), BATCH_WINDOWS):
        some = slice(at, at + BATCH_WINDOWS)
        last, target = classes[some, CONTEXT:], wanted[some].reshape(-1)
        odds = _class_odds(weights, tables, last, _attend(weights, classes[some], texts[some])[-1])
        total, opening = (odds @ sums).T
        found = np.log(odds[np.arange(len(target)), tables.classes[target]] / total)
        logs[some] = (found + tables.member_logs[last.reshape(-1), target]).reshape(-1, SCORED)
        opens[some] = np.log(opening / total).reshape(-1, SCORED)
    return logs.reshape(-1)[:len(inputs)], opens.reshape(-1)[:len(inputs)]


def score_words(logs: np.ndarray, opens: np.ndarray, starts: np.ndarray, ends_text: np.ndarray) -> np.ndarray:
    """Log probability that each word is spelled as it is, as a whole word.

    ``starts`` are the places of the words' first ids. A word is given that a word begins, and is over when
    another one does; the end of a text (``ends_text``) is a word that nothing follows.
    """
    after = np.append(opens[starts[1:]], 0)
    return np.add.reduceat(logs, starts) - opens[starts] + np.where(ends_text, 0, after)


def _gradients(weights: dict, tables: Tables, classes: np.ndarray, wanted: np.ndarray, texts: np.ndarray) -> dict:
    query, key, value, shares, totals, seen = _attend(weights, classes, texts)
    shares /= totals
    last, target = classes[:, CONTEXT:], tables.classes[wanted.reshape(-1)]
    miss = _class_odds(weights, tables, last, seen)
    miss /= miss.sum(axis=1, keepdims=True)
    miss[np.arange(len(target)), target] -= 1
    miss *= (texts[:, CONTEXT:].reshape(-1, 1) >= 0) / np.float32(len(target))
    back = (miss @ weights["out"].T).reshape(seen.shape)
    change = back @ value.transpose(0, 2, 1)
    change = shares * (change - (change * shares).sum(axis=2, keepdims=True))
    by_class = lambda of, x: np.eye(CLASSES, dtype=np.float32)[of.reshape(-1)].T @ x.reshape(-1, WIDTH)
    return {"query": by_class(last, change @ key), "key": by_class(classes, change.transpose(0, 2, 1) @ query),
            "value": by_class(classes, shares.transpose(0, 2, 1) @ back), "out": seen.reshape(-1, WIDTH).T @ miss,
            "distance": np.bincount(np.maximum(_AWAY, 0).reshape(-1), change.sum(axis=0).reshape(-1),
                                    SCORED + CONTEXT).astype(np.float32)}


class Trainer:
    """Adam on batches of windows, from given weights."""

    def __init__(self, weights: dict[str, np.ndarray], tables: Tables):
        self.weights, self.tables, self.steps = {k: w.copy() for k, w in weights.items()}, tables, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def learn(self, inputs: np.ndarray, targets: np.ndarray, texts: np.ndarray, turn: int, rounds: int, seed: int) -> None:
        """Learn from the windows that are dealt to round ``turn``; all ``rounds`` of a ``seed`` together have each window once."""
        windows = cut_windows(self.tables.classes[inputs], targets, texts)
        drawn = np.random.default_rng(seed).permutation(len(windows[0]))[turn::rounds]
        for some in self._batches(drawn):
            self.steps += 1
            for name, slope in _gradients(self.weights, self.tables, *(w[some] for w in windows)).items():
                self.mean[name] += 0.1 * (slope - self.mean[name])
                self.square[name] += 0.01 * (slope ** 2 - self.square[name])
                size = np.sqrt(self.square[name] / (1 - 0.99 ** self.steps)) + 1e-8
                step = LEARNING_RATE * self.mean[name] / (1 - 0.9 ** self.steps) / size
                self.weights[name] = np.clip(self.weights[name] - step, -LARGEST_WEIGHT, LARGEST_WEIGHT)

    @staticmethod
    def _batches(drawn: np.ndarray, size: int = BATCH_WINDOWS // 2) -> Iterator[np.ndarray]:
        for at in range(0, len(drawn), size):
            yield drawn[at:at + size]
