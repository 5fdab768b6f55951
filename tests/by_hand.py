"""Unoptimized pure-Python reference implementations used to verify the Spark jobs."""

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable
from contextlib import suppress
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal


def as_number(text: str | None) -> float | None:
    match = text and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    )
    return float(text) if match and math.isfinite(float(text)) else None


def as_whole(text: str | None, bits: int = 64) -> int | None:
    match = text and re.fullmatch(r" *[+-]?\d+ *", text, re.ASCII)
    return (
        int(text)
        if match and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)
        else None
    )


def as_amount(value: object) -> Decimal | None:
    parsed = as_number(str(value))
    if parsed is None or abs(parsed) > 1e28:
        return None
    exact = Decimal(str(value).strip()) if parsed else Decimal(0)
    rounded = exact.quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=40))
    return (rounded or Decimal("0.00")) if rounded.copy_abs() < 10**27 else None


def as_date(text: str | None) -> date | None:
    match = text and re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d)( \d\d?:\d\d.*)?", text, re.ASCII
    )
    with suppress(ValueError):
        return date(*map(int, match.groups()[:3])) if match else None


def as_packed_date(value: float) -> date | None:
    digits = f"{int(value):08}"
    with suppress(ValueError):
        return (
            date(int(digits[4:]), int(digits[2:4]), int(digits[:2]))
            if value < 1e8
            else None
        )


def split_csv_fields(record: str, n_fields: int) -> list[str | None]:
    """Parse a CSV record character by character, padding or truncating to ``n_fields`` fields."""
    fields = [""]
    in_quotes = False
    at_field_start = True
    for token in re.findall(r'\\"|.', record, re.DOTALL):
        if token == '"' and (in_quotes or at_field_start):
            in_quotes = not in_quotes
        elif token == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += '"' if in_quotes and token == '\\"' else token
        at_field_start = token == "," and not in_quotes
    return [text or None for text in [*fields, *[""] * n_fields][:n_fields]]


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(prev[j] + (left_char != right_char), prev[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def folded(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    unaccented = "".join(char for char in decomposed if not unicodedata.combining(char))
    return re.sub(r"\s+", " ", unaccented.lower(), flags=re.ASCII).strip(" ")


def greedy_match_pairs(candidates: Iterable[tuple]) -> list[tuple]:
    """Greedily select one-to-one (left id, right id, offset) pairs by absolute offset, then ids."""
    matched_left = set()
    matched_right = set()
    matches = []
    for left, right, offset in sorted(
        candidates, key=lambda pair: (abs(pair[2]), pair)
    ):
        if left not in matched_left and right not in matched_right:
            matched_left.add(left)
            matched_right.add(right)
            matches.append((left, right, offset))
    return matches


def build_labelled_pairs(
    source: list[tuple], target: list[tuple], measures: set[int]
) -> list[tuple]:
    """Full outer join into (source row, target row, label). Rows start with their cutoff date."""

    def join_key(row):
        values = tuple(value for i, value in enumerate(row) if i not in measures)
        return object() if None in values else values

    def label_pair(src, tgt, matched=False):
        if matched and all(
            abs((src[i] or 0) - (tgt[i] or 0)) * 10 <= 1 for i in measures
        ):
            return src, tgt, "correcto"
        if all(value in (None, "") for value in tgt[1:]):
            return src, tgt, "faltante"
        if any(b is not None and a in (None, "") for a, b in zip(src[1:], tgt[1:])):
            return src, tgt, "sobrante"
        return src, tgt, "inconsistencia"

    target_by_key = defaultdict(list)
    source_keys = set(map(join_key, source))
    for row in target:
        target_by_key[join_key(row)].append(row)
    return [
        *(
            label_pair(src, tgt, matched=True)
            for src in source
            for tgt in target_by_key[join_key(src)]
        ),
        *(
            label_pair(src, [None] * len(src))
            for src in source
            if not target_by_key[join_key(src)]
        ),
        *(
            label_pair([None] * len(tgt), tgt)
            for tgt in target
            if join_key(tgt) not in source_keys
        ),
    ]
