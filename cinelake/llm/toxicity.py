"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one on what
sets toxic text apart.  A word that the second one compresses better than the
first is closer to toxic text; how many bytes better is its margin.  A text's
windows are its words, each between two marks that both dictionaries know:
where a dictionary knows the word, too, one match covers all three, so the
margin is several bytes even for short words.  How many windows reach each of
a row of margins is the evidence, and a logistic curve, fitted on texts that
neither dictionary has seen, calibrates those thresholds into the probability
that a text is toxic.

NULL and empty texts, and texts without letters, have no window and get the
curve's value for no evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.quality_model import held_out
from cinelake.llm.samples import labelled_texts

MARK = b"<~>"
MARGINS = range(2, 12)
DICTIONARY_BYTES = 16384
LEVEL = 12
#: Labelled texts that training reads at most, by class.
TOXIC_SAMPLE, ORDINARY_SAMPLE = 2000, 4000
THRESHOLD = 0.3
STEM_LENGTHS = range(4, 11)
#: Compressed words that a task remembers before it starts anew.
REMEMBERED = 400_000

_WORDS = re.compile(r"[^\W\d_]+")


def windows(text: str | None) -> list[str]:
    return _WORDS.findall(text.lower()) if text else []


def _stems(words: set[str]) -> set[str]:
    """The words and their beginnings."""
    return words | {w[:k] for w in words for k in STEM_LENGTHS if len(w) > k}


def _telling_words(toxic: list[set[str]], ordinary: list[set[str]]) -> Counter:
    """Words of toxic texts with a stem that ordinary texts clearly use less often, and their counts."""
    here = Counter(s for words in toxic for s in _stems(words))
    there = Counter(s for words in ordinary for s in _stems(words))
    telling = {
        s
        for s, n in here.items()
        if n >= 6 and (n - 2 * n**0.5) / len(toxic) > 3 * (there[s] + 2 * (there[s] + 1) ** 0.5) / len(ordinary)
    }
    counts = Counter(w for words in toxic for w in words)
    return Counter({w: n for w, n in counts.items() if w in telling or any(w[:k] in telling for k in STEM_LENGTHS)})


def _dictionary(counts: Counter, random: np.random.Generator) -> bytes:
    """A dictionary trained on lines of five words, each word as often as texts hold it, up to 20 times."""
    words = [MARK + w.encode() for w in sorted(counts) for _ in range(min(counts[w], 20))]
    random.shuffle(words)
    lines = [b"".join(words[i : i + 5]) + MARK for i in range(0, len(words), 5)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, lines).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself serves as dictionary
        return b"".join(lines)[-DICTIONARY_BYTES:] or MARK


@dataclass
class ToxicityModel:
    """Two dictionaries and the curve over a text's margins."""

    ordinary: bytes
    toxic: bytes
    curve: np.ndarray = field(default_factory=lambda: np.zeros(16))

    def __post_init__(self) -> None:
        self._start()

    def __getstate__(self) -> tuple:
        return self.ordinary, self.toxic, self.curve

    def __setstate__(self, state: tuple) -> None:
        self.ordinary, self.toxic, self.curve = state
        self._start()

    def _start(self) -> None:
        plain = {"write_checksum": False, "write_content_size": False, "write_dict_id": False}
        self._compress = [
            zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), **plain).compress
            for d in (self.ordinary, self.toxic)
        ]
        self._margins: dict[str, int] = {}

    def margin(self, word: str) -> int:
        """How many bytes fewer the toxic dictionary needs for the word."""
        known = self._margins.get(word)
        if known is None:
            if len(self._margins) >= REMEMBERED:
                self._margins.clear()
            window = MARK + word.encode() + MARK
            known = self._margins[word] = len(self._compress[0](window)) - len(self._compress[1](window))
        return known

    def evidence(self, text: str | None) -> np.ndarray:
        """For each of MARGINS how many windows reach it, every second one also as a share of the text, and 1."""
        margins = np.array([self.margin(w) for w in windows(text)])
        reached = np.array([(margins >= k).sum() for k in MARGINS])
        return np.concatenate((np.log1p(reached), np.log1p(200 * reached[::2] / (len(margins) + 20)), [1.0]))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.evidence(text) @ self.curve, -30, 30))))


def fit(toxic: list[str], ordinary: list[str], share: float, seed: int = 3) -> ToxicityModel:
    """Two thirds of the texts train the dictionaries, the rest the curve; `share` is the true share of toxic texts."""
    random = np.random.default_rng(seed)
    sets = [[set(windows(t)) for i, t in enumerate(texts) if i % 3] for texts in (toxic, ordinary)]
    common = Counter(w for words in sets[1] for w in words)
    telling = _telling_words(*sets) if all(sets) else Counter()
    model = ToxicityModel(_dictionary(common, random), _dictionary(telling or common, random))
    rest = [(t, 1.0) for t in toxic[::3]] + [(t, 0.0) for t in ordinary[::3]]
    if not toxic or not ordinary:
        model.curve[-1] = 30.0 if toxic else -30.0
        return model
    x, y = np.array([model.evidence(t) for t, _ in rest]), np.array([k for _, k in rest])
    for _ in range(30):  # Newton steps with a little ridge
        p = 1 / (1 + np.exp(-x @ model.curve))
        slope = x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(len(model.curve))
        model.curve = model.curve + np.linalg.solve(slope, x.T @ (y - p) - 0.1 * model.curve)
    model.curve[-1] += np.log(share / (1 - share)) - np.log(y.mean() / (1 - y.mean()))
    return model


def train(documents: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text") -> ToxicityModel:
    """Fit a model to documents whose `label` in `labels` (by doc_id) is 0 or 1.

    At most TOXIC_SAMPLE and ORDINARY_SAMPLE of them are used, in one task that
    returns the model alone.  Copies would pass for evidence, so of texts with
    the same longest line one is used.
    """
    sample, totals = labelled_texts(documents, labels, label, {1: TOXIC_SAMPLE, 0: ORDINARY_SAMPLE}, text)
    share = totals[1] / (totals[1] + totals[0]) if totals[1] and totals[0] else 0.5

    def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: dict[int, dict[str, str]] = {0: {}, 1: {}}
        for batch in batches:
            for kind, own in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist()):
                if own is not None:
                    texts[kind][max(own.split("\n"), key=lambda line: (len(line), line))] = own
        model = fit(list(texts[1].values()), list(texts[0].values()), share)
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (model.ordinary, model.toxic, model.curve.tobytes())], ["ordinary", "toxic", "curve"])

    fitted = sample.mapInArrow(fit_sample, "ordinary binary, toxic binary, curve binary").first()
    if fitted is None:  # an empty table has no partition to train in
        return fit([], [], share)
    return ToxicityModel(bytes(fitted["ordinary"]), bytes(fitted["toxic"]), np.frombuffer(fitted["curve"]).copy())


def with_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add the model's score for every whole text; an existing column of that name is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # two dictionaries of fixed size

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score, na_action=None).astype("float64")

    return documents.withColumn(score, scores(F.col(text)))


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model that has seen no held-out label."""
    scored = with_toxicity(documents.select("doc_id", "text"), train(documents, labels.filter(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
