"""Secret detection in text using three fixed regexes and a conditional random field (CRF)."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from playmart.llm.arrays import flatten_lists, run_offsets
from playmart.llm.crf import BEGIN, INSIDE, ChainModel
from playmart.llm.secret_examples import (
    generate_hard_negative,
    generate_synthetic_secret,
)
from playmart.llm.tasks import map_batches, map_texts, text_hash_fraction
from playmart.llm.token_features import NUM_FEATURES, tokenize

Span = tuple[str, int, int]

TAGGED = "tagged"

# kind -> (regex, capture group holding the secret, minimum length of that group)
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        6,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 0, 24),
}

# Prefilter run in Arrow: it rules out most texts at a fraction of the cost of Python regexes.
_ANY_PATTERN = "(?i)" + "|".join(pattern.pattern for pattern, _, _ in PATTERNS.values())
_SPANS_DDL = "array<struct<kind: string, start: long, end: long>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_SLICE_BYTES = 1 << 19
_WINDOW_TOKENS = 16
_WINDOWS_PER_KIND = 4


def pattern_spans(text: str, whole_matches: bool = False) -> list[Span]:
    """Return each regex's leftmost matches that meet its minimum length, sorted by start and kind.

    An assignment's span covers only its value, or starts at the keyword with ``whole_matches``.
    """
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def build_training_examples(documents: DataFrame, sample_size: int = 1000) -> DataFrame:
    """Build :func:`fit_tagger` examples from a deterministic sample of up to ``sample_size`` texts.

    Synthetic secrets and hard negatives are inserted between words, and the regexes label the
    rest. If the corpus is smaller than the sample size, each text is reused several times.
    """
    row_count = max(documents.count(), 1)
    texts_df = documents.select(
        coalesce(col("text").cast("string"), lit("")).alias("text")
    )
    candidates_df = texts_df.filter(
        text_hash_fraction() < 2 * sample_size / row_count
    ).distinct()
    variants_per_text = max(1, sample_size // row_count)

    def augment_batches(batches):
        for batch in batches:
            for text in batch["text"].to_pylist():
                rngs = (
                    Random(f"{variant} {text}") for variant in range(variants_per_text)
                )
                augmented, spans = zip(
                    *(_inject_synthetic_secrets(text, rng) for rng in rngs)
                )
                yield list(augmented), pa.array(spans, _SPANS_ARROW_TYPE)

    sample_df = candidates_df.orderBy(text_hash_fraction()).limit(sample_size)
    return map_batches(sample_df, augment_batches, f"text string, spans {_SPANS_DDL}")


def fit_tagger(examples_df: DataFrame, max_windows: int = 10_000) -> ChainModel:
    """Train a tagger on ``text`` and its secret ``spans``. With no examples, it tags nothing.

    The model is fitted on a deterministic sample of at most ``max_windows`` 16-token windows,
    centred on secrets, on other tokens with rare shapes, and on random positions.
    """

    def extract_windows(batches):
        for batch in batches:
            for text, spans in zip(
                batch["text"].to_pylist(), batch["spans"].to_pylist()
            ):
                yield _build_training_windows(text or "", spans or [])

    windows_df = map_batches(
        examples_df.select("text", "spans"),
        extract_windows,
        "x array<long>, y array<long>",
    )
    sample = windows_df.orderBy(xxhash64("x", "y")).limit(max_windows).toArrow()
    features = flatten_lists(sample["x"])[0].reshape(-1, _WINDOW_TOKENS, NUM_FEATURES)
    return ChainModel.fitted(
        features, flatten_lists(sample["y"])[0].reshape(-1, _WINDOW_TOKENS)
    )


def find_secrets(
    documents: DataFrame, tagger: ChainModel, whole_matches: bool = False
) -> DataFrame:
    """Add or replace ``spans``: kind, start and exclusive end in code points, sorted by start.

    Includes all regex matches, plus any additional tagger detections with kind ``tagged``. Null or
    empty texts have no spans. Each row is scanned independently and in full. See
    :func:`pattern_spans` for ``whole_matches``.
    """
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(tagger)

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            detect_spans(texts, broadcast_tagger.value, whole_matches),
            _SPANS_ARROW_TYPE,
        )

    return documents.withColumn(
        "spans", map_texts(documents, scan, _SPANS_DDL, _SLICE_BYTES)
    )


def redact_secrets(
    documents: DataFrame, tagger: ChainModel, mask: str = "<REDACTED>"
) -> DataFrame:
    """Return all rows with secrets in ``text`` replaced by ``mask``, merging overlapping spans."""
    broadcast_tagger = documents.sparkSession.sparkContext.broadcast(tagger)

    def redact(texts: pa.Array) -> pa.Array:
        findings = zip(texts, detect_spans(texts, broadcast_tagger.value))
        redacted = [
            _mask_spans(text.as_py(), spans, mask) if spans else None
            for text, spans in findings
        ]
        return pa.array(redacted, pa.string())

    redacted = map_texts(documents, redact, "string", _SLICE_BYTES)
    return documents.withColumn("text", coalesce(redacted, "text"))


def detect_spans(
    texts: pa.Array, tagger: ChainModel, whole_matches: bool = False
) -> list[list[Span]]:
    """Return each text's regex matches, plus any tagger spans that extend beyond them."""
    flagged_texts = zip(
        texts, pc.match_substring_regex(texts, _ANY_PATTERN).to_pylist()
    )
    spans = [
        pattern_spans(text.as_py(), whole_matches) if is_candidate else []
        for text, is_candidate in flagged_texts
    ]
    tokens = tokenize(texts)
    tags = tagger.decode(tokens.features, tokens.rows)
    tagged_idx = np.flatnonzero(tags)
    span_ids = np.cumsum(tags[tagged_idx] == BEGIN)
    offsets = run_offsets(
        tagged_idx - np.arange(len(tagged_idx)), span_ids, tokens.rows[tagged_idx]
    )
    first_idx = tagged_idx[offsets[:-1]]
    last_idx = tagged_idx[offsets[1:] - 1]
    for row, start, end in zip(
        tokens.rows[first_idx], *tokens.code_points(first_idx, last_idx).tolist()
    ):
        spans[row].append((TAGGED, start, end))
    return list(map(_drop_covered_spans, spans))


def _drop_covered_spans(spans: list[Span]) -> list[Span]:
    filtered_spans, max_end = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != TAGGED or end > max_end:
            filtered_spans.append((kind, start, end))
            max_end = max(max_end, end)
    return filtered_spans


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _inject_synthetic_secrets(text: str, rng: Random) -> tuple[str, list[Span]]:
    insert_offsets = sorted(
        text.find(" ", rng.randint(0, len(text))) + 1 for _ in range(6)
    )
    augmented, spans, cursor = "", [], 0
    for offset in insert_offsets:
        augmented = augmented + text[cursor:offset]
        cursor = offset
        if rng.random() < 0.5:
            prefix, secret, suffix = generate_synthetic_secret(rng)
            spans.append(
                (TAGGED, len(augmented + prefix), len(augmented + prefix + secret))
            )
            augmented += f"{prefix}{secret}{suffix} "
        else:
            augmented += f"{generate_hard_negative(rng)} "
    augmented += text[cursor:]
    return augmented, pattern_spans(augmented) + spans


def _build_training_windows(text: str, spans: list[dict]) -> tuple[list, list]:
    tokens = tokenize(pa.array([text]))
    n_tokens = len(tokens.rows)
    if not n_tokens:
        return [], []
    starts, ends = tokens.code_points(np.arange(n_tokens), np.arange(n_tokens))
    tags = np.zeros(n_tokens, np.int64)
    for span in spans:
        first_idx = np.searchsorted(ends, span["start"], side="right")
        span_tags = tags[first_idx : np.searchsorted(starts, span["end"])]
        span_tags[:], span_tags[:1] = INSIDE, BEGIN

    rng = np.random.default_rng(n_tokens + len(text))
    _, shape_ids, shape_counts = np.unique(
        tokens.features[0], return_inverse=True, return_counts=True
    )
    rarity_order = np.argsort(
        shape_counts[shape_ids] + n_tokens * tags + rng.random(n_tokens)
    )
    candidate_pools = [rng.permutation(np.flatnonzero(tags == BEGIN)), rarity_order]
    centres = np.concatenate(
        [
            *(pool[:_WINDOWS_PER_KIND] for pool in candidate_pools),
            rng.integers(n_tokens, size=1),
        ]
    )
    windows = (
        centres[:, None] + np.arange(_WINDOW_TOKENS) - _WINDOW_TOKENS // 2
    ) % n_tokens
    features = np.stack([feature[windows] for feature in tokens.features], axis=2)
    return list(features.reshape(len(windows), -1)), list(tags[windows])
