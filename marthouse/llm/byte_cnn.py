"""A small byte-level convolutional network in numpy, trained here and applied to whole texts.

Bytes are embedded, filters of several widths slide over fixed-length windows, each filter keeps its
largest answer in the window, and a linear layer gives one value per class.  Windows overlap by the
widest filter, so no filter position is lost at a border, and together they cover the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from marthouse.llm.texts import text_blocks

WINDOW, EMBED, FILTERS, WIDTHS = 256, 8, 16, (2, 4)
PAD = max(WIDTHS)


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of ``WINDOW + PAD`` bytes for each window of every text, and the first window of each text.

    The last ``PAD`` bytes are the next window's first ones.  Beyond a text's end there are zeros, so its rows
    don't depend on the texts beside it; a text without bytes has one window of zeros.
    """
    sizes = np.diff(offsets)
    count = np.maximum(1, -(-sizes // WINDOW))
    first = np.concatenate([[0], np.cumsum(count)])
    laid = np.zeros(int(first[-1]) * WINDOW + PAD, np.uint8)
    for a, n, w in zip(offsets[:-1].tolist(), sizes.tolist(), first[:-1].tolist()):
        laid[w * WINDOW:w * WINDOW + n] = data[a:a + n]
    rows = np.lib.stride_tricks.sliding_window_view(laid, WINDOW + PAD)[::WINDOW].copy()
    rows[first[1:] - 1, WINDOW:] = 0
    return rows, first


class ByteCnn:
    """Parameters of the network; ``fit`` trains them, ``logits`` scores windows."""

    def __init__(self, classes: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, by: (rng.standard_normal(shape) / np.sqrt(by)).astype(np.float32)
        self.params = {"embed": draw(256, EMBED, by=1), "out": draw(FILTERS * len(WIDTHS), classes, by=FILTERS),
                       "bias": np.zeros(classes, np.float32)}
        for w in WIDTHS:
            self.params[f"w{w}"] = draw(w * EMBED, FILTERS, by=w * EMBED)
            self.params[f"b{w}"] = np.zeros(FILTERS, np.float32)

    def fit(self, texts: np.ndarray, labels: np.ndarray, steps: int = 1200, batch: int = 64, rate: float = 4e-3) -> None:
        """Adam on the cross entropy of single windows (rows of ``WINDOW + PAD`` bytes)."""
        rng = np.random.default_rng(2)
        p, moved = self.params, {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.params.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(texts), batch)
            for k, g in self._gradients(texts[rows], labels[rows]).items():
                m, s = moved[k]
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)

    def _gradients(self, texts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p, n = self.params, len(texts)
        embedded = p["embed"][texts]
        pooled, kept = [], []
        for w in WIDTHS:
            columns = np.concatenate([embedded[:, k:k + WINDOW] for k in range(w)], axis=2)
            answers = columns @ p[f"w{w}"]
            best = answers.argmax(axis=1)
            top = np.take_along_axis(answers, best[:, None], 1)[:, 0] + p[f"b{w}"]
            pooled.append(np.maximum(top, 0))
            kept.append((w, columns[np.arange(n)[:, None], best], best, top > 0))
        hidden = np.concatenate(pooled, axis=1)
        chance = _softmax(hidden @ p["out"] + p["bias"])
        chance[np.arange(n), labels] -= 1
        chance /= n
        grads = {"out": hidden.T @ chance, "bias": chance.sum(0), "embed": np.zeros_like(p["embed"])}
        back = chance @ p["out"].T
        for k, (w, columns, best, live) in enumerate(kept):
            flow = back[:, k * FILTERS:(k + 1) * FILTERS] * live
            grads[f"w{w}"] = np.einsum("nfc,nf->cf", columns, flow)
            grads[f"b{w}"] = flow.sum(0)
            to_bytes = (flow[:, :, None] * p[f"w{w}"].T[None]).reshape(n, FILTERS, w, EMBED)
            for j in range(w):
                np.add.at(grads["embed"], texts[np.arange(n)[:, None], best + j], to_bytes[:, :, j])
        return grads

    def tables(self) -> dict[int, list[np.ndarray]]:
        """For each width the filters' answers to every pair of bytes, so that two bytes cost one look-up."""
        out = {}
        for w in WIDTHS:
            by_byte = [self.params["embed"] @ self.params[f"w{w}"][j * EMBED:(j + 1) * EMBED] for j in range(w)]
            out[w] = [(by_byte[j][:, None] + by_byte[j + 1][None]).reshape(65536, FILTERS) for j in range(0, w, 2)]
        return out

    def logits(self, rows: np.ndarray, tables: dict[int, list[np.ndarray]]) -> np.ndarray:
        """One row of class values for each row that ``windows`` gives."""
        n = len(rows)
        hidden = np.empty((n, FILTERS * len(WIDTHS)), np.float32)
        for at in range(0, n, 16):
            end = min(n, at + 16)
            pairs = rows[at:end, :-1].astype(np.int32) * 256 + rows[at:end, 1:]
            for k, w in enumerate(WIDTHS):
                answers = tables[w][0].take(pairs[:, :WINDOW], axis=0)
                for j, more in enumerate(tables[w][1:], 1):
                    answers += more.take(pairs[:, 2 * j:2 * j + WINDOW], axis=0)
                hidden[at:end, k * FILTERS:(k + 1) * FILTERS] = (
                    answers.max(axis=1) + self.params[f"b{w}"])
        return np.maximum(hidden, 0) @ self.params["out"] + self.params["bias"]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def log_chances(x: np.ndarray) -> np.ndarray:
    """Log of the softmax of each row."""
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def window_logits(model: ByteCnn, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block of texts: (values of all its windows, first window of each text)."""
    tables = model.tables()
    for _, data, offsets in text_blocks(column):
        rows, first = windows(data, offsets)
        yield model.logits(rows, tables), first


def sample_windows(texts: list[str], labels: np.ndarray, per_text: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``per_text`` random windows of each text with the text's label, for ``ByteCnn.fit``."""
    rng = np.random.default_rng(seed)
    rows, marks = [], []
    for text, label in zip(texts, labels):
        data = np.frombuffer((text or "").encode(), np.uint8)
        last = max(0, len(data) - WINDOW)
        for at in {int(x) for x in rng.integers(0, last + 1, per_text)}:
            row = np.zeros(WINDOW + PAD, np.uint8)
            part = data[at:at + WINDOW + PAD]
            row[:len(part)] = part
            rows.append(row)
            marks.append(label)
    return np.stack(rows), np.array(marks)
