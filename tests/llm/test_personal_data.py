"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
)
from wattloom.llm.crf import ChainCRF
from wattloom.llm.personal_data import PersonalDataTagger, redact_spans
from wattloom.llm.personal_patterns import match_patterns
from wattloom.llm.queries import build_personal_data_report

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)
TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    "x@y.z",
    ".",
    "-",
    " ",
    "+",
    "é",
    "1",
    "25",
    "256",
    "007",
    "1.2.",
    "(555)",
    "4242 4242",
]


def find_reference_matches(text: str) -> list[tuple]:
    def digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    def passes_luhn(number: str) -> bool:
        return (
            sum(
                int(c)
                for i, digit in enumerate(number[::-1])
                for c in str(int(digit) * (1 + i % 2))
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(digits(match)) <= 19 and passes_luhn(digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (regex, valid) in rules.items()
        for m in re.finditer(regex, text)
        if valid(m[0])
    ]


def score_all_paths(crf: ChainCRF, features: np.ndarray) -> dict[tuple, float]:
    emissions = crf.emissions(features)
    return {
        path: emissions[range(len(path)), path].sum()
        + crf.transitions[(0, *path), (*path, 0)].sum()
        for path in product(range(len(crf.transitions)), repeat=len(emissions))
    }


def make_random_crf(seed: int) -> tuple[ChainCRF, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    crf = ChainCRF(rng.normal([1, 0, 0], 2, (6, 3)), rng.normal(0, 1, (3, 3)))
    return crf, rng.integers(6, size=(2, 11)), np.array([0, 5, 6, 11])


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    rows = [(None, None), ("no span", [None, ("name", None, 2)])]
    for _ in range(150):
        name = ("name", "Dr. ", generate_text(rng, 2).title())
        phone = (
            "phone",
            "",
            f"({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}",
        )
        for kind, title, value in (name, phone):
            prefix = f"{generate_text(rng, rng.randint(0, 5))} {title}"
            suffix = rng.choice([" ", ", ", ". "]) + generate_text(
                rng, rng.randint(0, 5)
            )
            rows.append(
                (
                    prefix + value + suffix,
                    [(kind, len(prefix), len(prefix) + len(value))],
                )
            )
        rows.append(
            (
                f"{generate_text(rng, 3)}. {generate_text(rng, 2).title()} {generate_text(rng, 2)} {rng.randint(1, 2030)}",
                [],
            )
        )
    return spark.createDataFrame(rows, LABELLED_SCHEMA)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join), max_size=4
    )
)
def test_patterns_match_reference_regexes(texts):
    assert match_patterns(pa.array(texts, pa.string())) == [
        find_reference_matches(text) for text in texts
    ]


def test_very_long_runs_are_searched_in_linear_time():
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000 + ".1",
        "+1" + " " * 500_000,
        "0" * 9000 + ".1.2.3",
        "a@b.c_d@e.f",
    ]
    assert match_patterns(pa.array(texts)) == [
        [],
        [],
        [],
        [("ip", 0, 9006)],
        [("email", 0, 5), ("email", 5, 11)],
    ]


@pytest.mark.parametrize("seed", range(20))
def test_crf_decode_returns_highest_scoring_path(seed):
    crf, features, offsets = make_random_crf(seed)
    scores = [
        score_all_paths(crf, sequence)
        for sequence in np.split(features, offsets[1:-1], axis=1)
    ]
    assert list(crf.decode(features, offsets)) == [
        label for paths in scores for label in max(paths, key=paths.get)
    ]


def test_crf_gradient_matches_finite_differences():
    crf, features, offsets = make_random_crf(0)
    labels = np.arange(11) % 3
    initial_params = np.vstack([crf.weights, crf.transitions])
    direction = np.random.default_rng(1).normal(size=initial_params.shape)

    def loss(params: np.ndarray) -> float:
        perturbed_crf = ChainCRF(params[:-3], params[-3:])
        total = 0.0
        for start, end in zip(offsets, offsets[1:]):
            path_scores = score_all_paths(perturbed_crf, features[:, start:end])
            total += (
                np.logaddexp.reduce(list(path_scores.values()))
                - path_scores[tuple(labels[start:end])]
            )
        return total

    numerical_derivative = (
        loss(initial_params + 1e-5 * direction)
        - loss(initial_params - 1e-5 * direction)
    ) / 2e-5
    assert (
        crf.loss_gradient(features, labels, offsets) * direction
    ).sum() == pytest.approx(numerical_derivative)


def test_tagger_detects_unseen_names_and_phones_alongside_pattern_matches(
    spark, labelled
):
    texts = [
        "😀 ask Dr. Zoë Quill, or (415) 555-0100 or z@q.example now",
        "it ended. Plain Words in 1999",
        *EDGE_CASE_TEXTS,
    ]
    tagged_df = PersonalDataTagger.fit(labelled).find(
        make_documents_df(spark, texts).withColumn("spans", lit("replaced"))
    )
    redacted = [
        row[1]
        for row in collect_sorted_by_id(tagged_df.select("doc_id", redact_spans()))
    ]
    assert redacted == ["😀 ask Dr. [NAME], or [PHONE] or [EMAIL] now", *texts[1:]]


def test_report_sorts_spans_by_kind_and_start(spark, labelled):
    docs = make_documents_df(
        spark, ["(415) 555-0100 or +34 600 000 000 at 10.0.0.1", None], [1, 2]
    )
    pattern_spans = "ip:37:45,phone:18:33"
    digests = [
        hashlib.sha256(spans.encode()).hexdigest() for spans in (pattern_spans, "")
    ]
    expected = [
        (1, 0, 1, 0, 1, digests[0], "ip:37:45,phone:0:14,phone:18:33"),
        (2, 0, 0, 0, 0, digests[1], ""),
    ]
    assert (
        collect_sorted_by_id(build_personal_data_report(docs.union(docs), labelled))[
            ::2
        ]
        == expected
    )
    assert [
        row.spans
        for row in collect_sorted_by_id(
            build_personal_data_report(docs, labelled.limit(0))
        )
    ] == [pattern_spans, ""]
    assert build_personal_data_report(docs.limit(0), labelled).collect() == []
