"""Detection and redaction of personally identifiable information (PII).

Plain e-mail addresses, IPv4 addresses, card numbers and international phone numbers match strict patterns and
are marked ``certain``. Everything else is ambiguous: ten digits may be a phone number or an order number. Loose
patterns generate possibly overlapping candidate spans, boosted trees score each on its format and context, and
calibrated thresholds select those to redact.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, col
from tablewright.llm.fitting import logistic_loss, minimise, sigmoid
from tablewright.llm.pii_candidates import (
    STRICT_PATTERNS,
    PII_KINDS,
    CANDIDATE_PATTERNS,
    Span,
    find_spans,
    extract_span_features,
)
from tablewright.llm.ragged import from_arrow
from tablewright.llm.rows import packed, unpack_columns
from tablewright.llm.symmetric_trees import BoostedTrees
from tablewright.llm.text_blocks import map_text_blocks

# One in this many annotated texts is held out from training and used for calibration.
CALIBRATION_INTERVAL = 4

_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
_SPAN_DDL = "kind: string, start: int, end: int"


@dataclass(frozen=True)
class PiiDetector:
    """A boosted-tree span classifier with Platt scaling (``slope``, ``offset``) and a threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    offset: float
    thresholds: Mapping[str, float]

    def spans(self, text: ColumnOrName = "text") -> Column:
        """Detect PII in the full text as ``array<struct<kind, start, end, probability, certain>>``, without a shuffle.

        Offsets are in code points, and spans are sorted by start, then in ``PII_KINDS`` order. All strict matches
        are returned, even where two kinds overlap. Candidates that meet their threshold are added in descending
        probability unless they overlap a selected span; ties go to the longer span, then the earlier one.
        Null and empty texts yield an empty array.
        """
        arrow_type = pa.list_(
            pa.struct(
                _SPAN_FIELDS | {"probability": pa.float64(), "certain": pa.bool_()}
            )
        )

        def detect(texts: pa.Array) -> pa.Array:
            strict = find_spans(texts, STRICT_PATTERNS, overlapped=False)
            likely = self._likely(texts)
            return pa.array(
                [
                    _select_spans(strict.get(row, []), likely.get(row, {}))
                    for row in range(len(texts))
                ],
                arrow_type,
            )

        return_type = (
            f"array<struct<{_SPAN_DDL}, probability: double, certain: boolean>>"
        )
        return map_text_blocks(detect, F.make_valid_utf8(col(text)), return_type)

    def _likely(self, texts: pa.Array) -> dict[int, dict[Span, float]]:
        candidates = _find_candidates(texts)
        accepted_by_row = {}
        if candidates:
            logits = self.trees.logits(
                np.stack([features for _, _, features in candidates])
            )
            for (row, span, _), prob in zip(
                candidates, sigmoid(self.slope * logits + self.offset)
            ):
                if prob >= self.thresholds[span.kind]:
                    accepted_by_row.setdefault(row, {})[span] = prob
        return accepted_by_row


def fit_pii_detector(
    annotated: DataFrame,
    *,
    text: str = "text",
    spans: str = "spans",
    precision: float = 0.98,
    rounds: int = 60,
    depth: int = 6,
    max_examples: int = 50_000,
) -> PiiDetector:
    """Train a detector on texts whose PII is annotated in ``spans``, an ``array<struct<kind, start, end>>``.

    A candidate is positive if it exactly matches an annotated span; a null array means no PII. At most
    ``max_examples`` candidates, sampled by hash, are collected to the driver. Each kind's threshold is the lowest
    probability of at least 0.5 at which held-out candidates reach ``precision``. If there is none, that kind's
    candidates are never selected. Raises ``ValueError`` unless both the training and calibration splits contain
    positive and negative examples.
    """
    arrow_type = pa.list_(
        pa.struct(_SPAN_FIELDS | {"features": pa.list_(pa.float32())})
    )

    def generate_candidates(texts: pa.Array) -> pa.Array:
        candidates_by_row = [[] for _ in range(len(texts))]
        for row, span, features in _find_candidates(texts):
            candidates_by_row[row].append((*span, features))
        return pa.array(candidates_by_row, arrow_type)

    candidates = map_text_blocks(
        generate_candidates,
        F.make_valid_utf8(col(text)),
        f"array<struct<{_SPAN_DDL}, features: array<float>>>",
    )
    ground_truth = F.transform(
        col(spans),
        lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
    )
    examples = (
        annotated.select(
            F.xxhash64(col(text)).alias("text_hash"),
            ground_truth.alias("truth"),
            candidates.alias("proposed"),
        )
        .select("text_hash", "truth", F.inline("proposed"))
        .selectExpr(
            "kind",
            "features",
            "array_contains(truth, concat_ws(':', kind, start, end)) is true as label",
            f"pmod(text_hash, {CALIBRATION_INTERVAL}) = 0 as held_out",
            "xxhash64(text_hash, kind, start, end) as turn",
        )
        .orderBy("turn")
        .limit(max_examples)
        .toArrow()
    )
    kinds, labels, held_out = (
        examples[name].to_numpy() for name in ("kind", "label", "held_out")
    )
    if len(set(zip(labels, held_out))) < 4:
        raise ValueError(
            "the annotated texts must give right and wrong proposals, to fit on and to calibrate on"
        )
    features = from_arrow(examples["features"])[0].reshape(len(examples), -1)
    trees = BoostedTrees.fit(features[~held_out], labels[~held_out], rounds, depth)

    logits, kinds, labels = (
        trees.logits(features[held_out]),
        kinds[held_out],
        labels[held_out],
    )
    slope, offset = _fit_platt_scaling(logits, labels)
    probs = sigmoid(slope * logits + offset)
    thresholds = {
        kind: _threshold_for_precision(
            probs[kinds == kind], labels[kinds == kind], precision
        )
        for kind in PII_KINDS
    }
    return PiiDetector(trees, slope, offset, thresholds)


def redact(
    documents: DataFrame, detector: PiiDetector, text: str = "text"
) -> DataFrame:
    """Replace detected PII with tags such as ``[EMAIL]`` and record the spans in ``pii_spans``.

    Offsets refer to the original text. Nulls and other columns are preserved; an existing ``pii_spans`` is overwritten.
    """
    packed_df = packed(
        documents, text=F.make_valid_utf8(col(text)), spans=detector.spans(text)
    )

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_tag_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    redacted = redact_batch(F.when(F.size("spans") > 0, F.col("text")), "spans")
    return unpack_columns(
        packed_df,
        {
            text: F.coalesce(redacted, F.col("original")[text]),
            "pii_spans": F.col("spans"),
        },
    )


def _find_candidates(texts: pa.Array) -> list[tuple[int, Span, np.ndarray]]:
    candidates = []
    for row, spans in find_spans(texts, CANDIDATE_PATTERNS, overlapped=True).items():
        text = texts[row].as_py()
        candidates += [
            (row, span, extract_span_features(text, span))
            for span in dict.fromkeys(spans)
        ]
    return candidates


def _select_spans(
    strict_spans: list[Span], candidate_probs: Mapping[Span, float]
) -> list[tuple]:
    selected = [(*span, 1.0, True) for span in strict_spans]
    if candidate_probs:
        covered = np.zeros(max(span.end for span in candidate_probs), bool)
        for span in strict_spans:
            covered[span.start : span.end] = True
        for span in sorted(
            candidate_probs,
            key=lambda span: (
                -candidate_probs[span],
                span.start - span.end,
                span.start,
            ),
        ):
            if not covered[span.start : span.end].any():
                covered[span.start : span.end] = True
                selected.append((*span, candidate_probs[span], False))
    return sorted(selected, key=lambda span: (span[1], PII_KINDS.index(span[0])))


def _tag_spans(text: str | None, spans: list[dict]) -> str | None:
    if text is None:
        return None
    parts, last_end = [], 0
    for span in spans:
        if span["end"] > last_end:
            parts += [text[last_end : span["start"]], f"[{span['kind'].upper()}]"]
            last_end = span["end"]
    return "".join([*parts, text[last_end:]])


def _fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and offset, using label smoothing to keep them finite."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = logistic_loss(params[0] * logits + params[1], targets)
        return loss, np.array([errors @ logits, errors.sum()])

    return tuple(minimise(objective, 2).tolist())


def _threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.arange(50, 100) / 100:
        selected_labels = labels[probs >= threshold]
        if len(selected_labels) and selected_labels.mean() >= precision:
            return float(threshold)
    return np.inf
