"""A small causal self-attention model over token ids, trained and applied with numpy.

The next id is predicted by several experts: how often ids followed the one
before in the corpus, a copy of one of the ids before it, and a few learned
distributions, which come to stand for languages or topics. Self-attention over
up to ``2 * STRIDE`` ids before it chooses what to copy and how much each expert
counts. Frequent ids are classes of their own; the others share a class, in
which they have their corpus shares. Every expert's chances add up to one, so
the model's do, too, and only the chance of the id that follows is worked out.

Texts are cut into windows of ``2 * STRIDE`` ids that overlap by half: the
second half is scored, the first is context. Every id is scored once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

CLASSES = 1024
"""The model knows this many ids less one by themselves, the most frequent ones."""
WIDTH = 16
TOPICS = 8
STRIDE = 8
WINDOWS_AT_ONCE = 256
NEVER = np.float32(-1e9)
STEEPEST = 40
"""Scores before an exponential stay within this, which no trained weight comes near."""
ONES = np.ones(CLASSES, np.float32)

TABLES = {"query": (CLASSES, WIDTH), "key": (CLASSES, WIDTH), "value": (CLASSES, WIDTH), "distance": (2 * STRIDE, 1),
          "gate": (WIDTH + 1, TOPICS + 2), "topic": (CLASSES, TOPICS)}
"""Weights: vectors of each class, of each distance, from attention to experts, and the learned distributions."""

_FAR = STRIDE + np.arange(STRIDE)[:, None] - np.arange(2 * STRIDE)
DISTANCE = np.clip(_FAR, 0, None)
LATER = np.where(_FAR < 0, NEVER, np.float32(0))


def id_classes(counts: np.ndarray) -> np.ndarray:
    """Class of every id, by falling count."""
    found = np.full(len(counts), CLASSES - 1)
    found[np.argsort(-counts, kind="stable")[:CLASSES - 1]] = np.arange(min(CLASSES - 1, len(counts)))
    return found


def class_pairs(classes: np.ndarray) -> np.ndarray:
    """Each class with the one before it, as one number. The first follows the last, as all texts end alike."""
    return np.concatenate([classes[-1:], classes[:-1]]) * CLASSES + classes


def to_vector(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([weights[name].ravel() for name in TABLES]).astype(np.float64)


def from_vector(vector: np.ndarray) -> dict[str, np.ndarray]:
    ends = np.cumsum([rows * columns for rows, columns in TABLES.values()])
    return {name: part.reshape(shape).astype(np.float32)
            for (name, shape), part in zip(TABLES.items(), np.split(vector, ends[:-1]))}


@dataclass
class Model:
    """``classes`` and ``share`` (natural logarithm, within the class) of every id, ``follow`` (chance of a
    class after another, in one row) and the trained ``weights``."""

    classes: np.ndarray
    share: np.ndarray
    follow: np.ndarray
    weights: dict[str, np.ndarray]

    @staticmethod
    def counted(counts: np.ndarray, pairs: np.ndarray) -> Model:
        """A model that knows the corpus' counts of ids and of pairs of classes, still to be trained."""
        classes = id_classes(counts)
        smooth = counts + 0.1
        total = np.bincount(classes, smooth, CLASSES)
        alone = (total / total.sum()).astype(np.float32)
        pairs = pairs.reshape(CLASSES, CLASSES).astype(np.float32)
        kinds = np.count_nonzero(pairs, axis=1)[:, None] + 1  # a class followed by many others will be followed by new ones
        follow = (pairs + kinds * alone) / (pairs.sum(axis=1, keepdims=True) + kinds)
        pick = np.random.default_rng(7)
        weights = {name: pick.normal(0, 0.1, shape).astype(np.float32) for name, shape in TABLES.items()}
        weights["topic"] += np.log(np.maximum(alone, 1e-12))[:, None]
        weights["gate"][-1, 0] = 2
        return Model(classes, np.log(smooth / total[classes]).astype(np.float32), follow.ravel().astype(np.float32), weights)

    def windows(self, ids: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Windows of all texts, some at a time: scored places and whether they are in the text, the classes
        before all places of the window and at the scored ones, and a penalty on places before the text.

        Each text ends with the end id, which so stands before the first id of the next one.
        """
        target = self.classes[ids]
        before = np.concatenate([target[-1:], target[:-1]])
        starts = np.concatenate([[0], ends[:-1]])
        number = -(-(ends - starts) // STRIDE)
        text = np.repeat(np.arange(len(ends)), number)
        first = starts[text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number))
        for at in range(0, len(first), WINDOWS_AT_ONCE):
            own, begin = text[at:at + WINDOWS_AT_ONCE], first[at:at + WINDOWS_AT_ONCE, None]
            places = begin + np.arange(-STRIDE, STRIDE)
            outside = np.where(places < starts[own, None], NEVER, np.float32(0))
            scored = places[:, STRIDE:]
            held = scored < ends[own, None]
            scored = np.minimum(scored, len(ids) - 1)
            yield scored, held, before[np.clip(places, 0, len(ids) - 1)], target[scored], outside

    def topics(self) -> np.ndarray:
        odds = np.exp(self.weights["topic"] - self.weights["topic"].max(axis=0))
        return odds / odds.sum(axis=0)

    def predict(self, context: np.ndarray, target: np.ndarray, outside: np.ndarray, topics: np.ndarray) -> tuple[np.ndarray, ...]:
        """What attention sees, what it gathers, the experts' weights, and their chances of the target."""
        w = self.weights
        last = context[:, STRIDE:]
        look = w["query"][last] @ w["key"][context].transpose(0, 2, 1)
        look += w["distance"][DISTANCE, 0]
        np.clip(look, -STEEPEST, STEEPEST, out=look)
        look += LATER
        look += outside[:, None]
        np.exp(look, out=look)
        # The last column of the values is one, so that it gathers the sum to divide by.
        found = (look @ np.column_stack([w["value"], ONES])[context]).reshape(-1, WIDTH + 1)
        scale = 1 / found[:, -1:]
        found *= scale
        gate = found @ w["gate"]
        np.exp(np.clip(gate, -STEEPEST, STEEPEST, out=gate), out=gate)
        gate /= gate @ np.ones((gate.shape[1], 1), np.float32)
        copied = np.einsum("bij,bij->bi", look, context[:, None] == target[:, :, None], dtype=np.float32)
        chance = np.concatenate([self.follow[last * CLASSES + target].reshape(-1, 1), copied.reshape(-1, 1) * scale,
                                 topics[target.ravel()]], axis=1)
        return look, scale, found, gate, chance

    def log_probabilities(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Natural logarithm of every id's probability, given those before it in its text."""
        out = self.share[ids].astype(np.float64)
        topics = self.topics()
        for scored, held, context, target, outside in self.windows(ids, ends):
            *_, gate, chance = self.predict(context, target, outside, topics)
            out[scored[held]] += np.log(np.einsum("nm,nm->n", gate, chance)[held.ravel()])
        return out

    def slopes(self, held: np.ndarray, context: np.ndarray, target: np.ndarray, outside: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean loss over one batch of windows."""
        w, topics, last = self.weights, self.topics(), context[:, STRIDE:]
        look, scale, found, gate, chance = self.predict(context, target, outside, topics)
        look *= scale.reshape(*last.shape, 1)
        each = gate * chance
        total = each.sum(axis=1, keepdims=True)
        weight = held.reshape(-1, 1) / np.float32(held.sum())
        blame = each / total * weight
        to_gate = gate * weight - blame
        to_found = (to_gate @ w["gate"][:-1].T).reshape(*last.shape, WIDTH)
        same = context[:, None] == target[:, :, None]
        to_look = to_found @ w["value"][context].transpose(0, 2, 1)
        to_look -= (gate[:, 1:2] / total * weight).reshape(*last.shape, 1) * same
        to_look = look * (to_look - (to_look * look).sum(axis=2, keepdims=True))

        def per_class(classes: np.ndarray, change: np.ndarray) -> np.ndarray:
            columns = change.size // classes.size
            cells = classes.reshape(-1, 1) * columns + np.arange(columns)
            return np.bincount(cells.ravel(), change.ravel(), CLASSES * columns).reshape(CLASSES, columns)

        return {"query": per_class(last, to_look @ w["key"][context]),
                "key": per_class(context, to_look.transpose(0, 2, 1) @ w["query"][last]),
                "value": per_class(context, look.transpose(0, 2, 1) @ to_found),
                "distance": np.bincount(DISTANCE.ravel(), to_look.sum(axis=0).ravel(), 2 * STRIDE)[:, None],
                "gate": found.T @ to_gate,
                "topic": topics * blame[:, 2:].sum(axis=0) - per_class(target, blame[:, 2:])}

    def train(self, ids: np.ndarray, ends: np.ndarray, memory: dict[str, np.ndarray], rate: float = 0.05) -> None:
        """One pass over texts, with a step per batch of windows (Adagrad; ``memory`` holds its squares)."""
        for _, *batch in self.windows(ids, ends):
            for name, slope in self.slopes(*batch).items():
                memory[name] = memory.get(name, 1e-10) + slope ** 2
                self.weights[name] -= (rate * slope / np.sqrt(memory[name])).astype(np.float32)
