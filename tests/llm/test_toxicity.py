"""Test the clause grammar on single sentences and fitted models on held-out documents. All toxic text is synthetic."""

from __future__ import annotations

import os
import random
from collections import Counter
from math import prod

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_multiset,
    make_edge_case_documents,
    generate_random_text,
    table,
)
from voltframe.llm import queries
from voltframe.llm.toxicity.grammar import ClauseMatcher
from voltframe.llm.toxicity.learning import fit_toxicity
from voltframe.llm.toxicity.scoring import ToxicityModel, drop_toxic, score_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"
EXPECTED_PATTERNS = {
    "You are an IDIOT.": ["insult+targeted"],
    "That was a stupid plan": ["insult"],
    "Thank you. What a stupid plan!": ["insult"],
    "You are such worthless trash": ["insult+repeated+targeted"],
    "You are not an idiot": ["insult+targeted+negated"],
    "You aren't stupid, but you are a moron": [
        "insult+targeted+negated",
        "insult+targeted",
    ],
    "I'll kill you": ["threat+targeted"],
    "Kill yourself": ["threat+targeted"],
    "I will never hurt you": ["threat+targeted+negated"],
    "We will kill the process": ["threat"],
    "These shoes hurt you": [],
    'She said "you moron. You loser." You idiot.': ["insult+targeted+reported"] * 2
    + ["insult+targeted"],
    "He wrote that he will shoot you": ["threat+targeted+reported"],
    'An open " quote\nYou idiot': ["insult+targeted"],
    "Ich werde dich töten, Trottel": ["threat+targeted", "insult"],
}
NON_TOXIC_TEXTS = [
    "Take out the trash.",
    "The clown made the children laugh.",
    "Skim the scum off the broth, and thank you.",
    "The village idiot is a stock figure.",
    "We will kill the process",
    "You are not an idiot.",
    'He said "you are an idiot".',
]
TERMINATORS = ('"', ",", ".", "\n")
SCORE_FACTORS = {"repeated": 1 / 0.9, "insult": 0.9, "negated": 0.1, "reported": 0.2}


def plain_clauses(tokens: list[str]) -> list[tuple[str, float]]:
    """Reference implementation of the grammar that inspects each word's context instead of using a state machine."""
    ends = [i for i, token in enumerate([*tokens, "\n"]) if token in TERMINATORS]
    clauses = []

    def tokens_since(index: int, *delimiters: str) -> list[str]:
        return tokens[
            max(
                (end + 1 for end in range(index) if tokens[end] in delimiters),
                default=0,
            ) : index
        ]

    for start, end in zip([0, *(end + 1 for end in ends)], ends):
        words = tokens[start:end]
        contexts = {
            start + i: words[:i][-4:]
            for i, word in enumerate(words)
            if word in ("idiot", "kill")
        }
        flags = {
            "insult": "idiot" in words,
            "repeated": words.count("idiot") > 1,
            "threat": any(
                tokens[i] == "kill" and (i == start or "will" in context)
                for i, context in contexts.items()
            ),
            "targeted": "you" in words,
            "negated": all("not" in context for context in contexts.values()),
            "reported": all(
                tokens_since(i, "\n").count('"') % 2
                or "said" in tokens_since(i, '"', ".", "\n")
                for i in contexts
            ),
        }
        if flags["insult"] or flags["threat"]:
            matched = [flag for flag in flags if flags[flag]]
            target_factor = 1 if flags["targeted"] else 0.7 if flags["insult"] else 0.2
            clauses.append(
                (
                    "+".join(matched),
                    pytest.approx(
                        target_factor
                        * prod(SCORE_FACTORS.get(flag, 1) for flag in matched)
                    ),
                )
            )
    return clauses


def test_matcher_agrees_with_reference_on_random_token_sequences():
    rng = random.Random(0)
    vocabulary = [*"idiot kill will you not said a a a a a a".split(), *TERMINATORS]
    sequences = [rng.choices(vocabulary, k=rng.randrange(30)) for _ in range(5000)]
    actual = ClauseMatcher().match_all([" ".join(tokens) for tokens in sequences])
    assert [[clause[2:] for clause in clauses] for clauses in actual] == list(
        map(plain_clauses, sequences)
    )


def test_abusive_word_prefilter_has_no_false_negatives():
    matcher = ClauseMatcher(["grüß", "λογος ", "4chan", "i̇xyz"])
    rng = random.Random(0)
    parts = [
        "GRÜẞ",
        "grüß",
        "ΛΟΓΟΣ",
        "4CHAN",
        "İxyz",
        "IDIOT",
        "don't",
        "'a",
        "_",
        " ",
        "é",
    ]
    texts = ["".join(rng.choices(parts, k=3)) for _ in range(3000)]
    assert matcher.match_all(texts) == list(map(matcher.match, texts))


def test_clause_patterns():
    matcher = ClauseMatcher()
    assert {
        text: [clause.pattern for clause in matcher.match(text)]
        for text in EXPECTED_PATTERNS
    } == EXPECTED_PATTERNS


def test_clause_offsets_and_combined_weight():
    text = "Füße 😀. They said it is not stupid; fine"
    (clause,) = ClauseMatcher().match(text)
    assert text[clause.start : clause.end] == " They said it is not stupid"
    assert clause.weight == pytest.approx(0.9 * 0.7 * 0.1 * 0.2)


def test_default_model_scores_clauses_rather_than_keywords(spark):
    toxic_texts = [
        "You are an idiot.",
        "I will kill you",
        f"{generate_random_text(0, 50_000)}. You moron!",
    ]
    scores = score_toxicity(table(spark, enumerate(toxic_texts + NON_TOXIC_TEXTS)))
    assert [
        predicted
        for _, predicted in sorted(collect_multiset(scores, "doc_id", "predicted"))
    ] == [1] * 3 + [0] * len(NON_TOXIC_TEXTS)


def test_learns_stem_of_unknown_insults(spark):
    rng = random.Random(0)

    def make_text(doc_id: int) -> str:
        words = generate_random_text(
            doc_id if doc_id > 40 or doc_id % 5 else 0, 80
        ).split()
        for _ in range(0 if doc_id % 5 else 3):
            words.insert(
                rng.randrange(80), "grumb" + generate_random_text(rng.random(), 1)
            )
        return " ".join(words)

    docs = table(spark, [(doc_id, make_text(doc_id)) for doc_id in range(300)])
    model = fit_toxicity(
        docs,
        table(
            spark,
            [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(150)],
            LABELS_SCHEMA,
        ),
    )
    assert model.insult_stems == ("grumb",)
    assert set(
        collect_multiset(score_toxicity(docs, model).where("predicted = 1"), "doc_id")
    ) == {(i,) for i in range(0, 300, 5)}
    unseen_docs = table(
        spark, [(0, "You are not grumbly."), (1, "You grumbly grumbler!")]
    )
    assert collect_multiset(drop_toxic(unseen_docs, model), "doc_id") == {(0,): 1}


def test_held_out_accuracy_on_sample_data(spark, monkeypatch):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    model = queries.toxicity_model(spark, data_dir)
    filtered_df = drop_toxic(
        table(spark, enumerate([*NON_TOXIC_TEXTS, "You are trash."])), model
    )
    assert collect_multiset(filtered_df, "text") == Counter(zip(NON_TOXIC_TEXTS))
    monkeypatch.setattr(queries, "toxicity_model", lambda *_: model)
    held_out_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    labelled_rows = held_out_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    confusion_matrix = Counter((row.toxic, row.predicted) for row in labelled_rows)
    # The sample's labels are noisy: about one in fifteen texts labelled toxic contains no insult.
    assert (
        confusion_matrix[1, 1]
        >= 0.9 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 100
    )
    assert confusion_matrix[1, 1] >= 0.97 * sum(
        row.toxic and row.n_clauses > 0 for row in labelled_rows
    )
    assert confusion_matrix[0, 1] <= 0.005 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    queries.read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.when(
        queries.is_held_out(F.col("doc_id")), 1 - F.col("toxic")
    ).otherwise(F.col("toxic"))
    labels = queries.read_table(spark, sample_dir, "labels")
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert queries.toxicity_model(spark, str(tmp_path)) == queries.toxicity_model(
        spark, sample_dir
    )


def test_handles_edge_case_documents_and_labels(spark):
    docs = table(
        spark,
        [*make_edge_case_documents(), (8, "You stupid idiot"), (5, "zzz, you idiot")],
    )
    labels = table(
        spark,
        [(1, 0), (2, 0), (5, 0), (5, None), (None, 1), (8, 0), (8, 1), (99, 1)],
        LABELS_SCHEMA,
    )
    model = fit_toxicity(docs, labels)
    scores = score_toxicity(docs, model)
    assert collect_multiset(
        scores.where("score BETWEEN 0 AND 1"), "doc_id"
    ) == collect_multiset(docs, "doc_id")
    assert collect_multiset(drop_toxic(docs, model)) == collect_multiset(
        table(spark, make_edge_case_documents())
    )


def test_empty_tables(spark):
    assert (
        fit_toxicity(table(spark, []), table(spark, [], LABELS_SCHEMA))
        == ToxicityModel()
    )
    assert score_toxicity(table(spark, [])).collect() == []
