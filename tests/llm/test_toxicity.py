"""The insults and threats in this module are synthetic test data."""

import pytest

from promptmill.llm.clause_grammar import (
    NEGATION_WEIGHT,
    REPORTED_SPEECH_WEIGHT,
    THREAT_WITHOUT_INTENT_WEIGHT,
    UNTARGETED_INSULT_WEIGHT,
)
from promptmill.llm.queries import document_toxicity
from promptmill.llm.toxic_lexicon import COMMON_INSULTS
from promptmill.llm.toxicity import (
    ClauseMatcher,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from promptmill.sources.tables import read_table
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def matcher():
    return ClauseMatcher(ToxicityModel().insults)


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("You are an IDIOT.", [1]),
        ("What an idiot you are", [1]),
        ("That plan is stupid and always was", [UNTARGETED_INSULT_WEIGHT]),
        ("You stupid loser", [2]),
        ("You are not an idiot", [NEGATION_WEIGHT]),
        ("You aren't stupid", [NEGATION_WEIGHT]),
        ("Not me, but you, idiot", [1]),
        ("Not at all. You idiot", [1]),
        ("Someone called you an idiot", [REPORTED_SPEECH_WEIGHT]),
        ('The phrase "you idiot" is rude', [REPORTED_SPEECH_WEIGHT]),
        (
            "A friend said you are not stupid",
            [REPORTED_SPEECH_WEIGHT * NEGATION_WEIGHT],
        ),
        ("I'll hurt you", [1]),
        ("Such words hurt people", [THREAT_WITHOUT_INTENT_WEIGHT]),
        ("I will never hurt you", [NEGATION_WEIGHT]),
        ("This will kill the process", []),
        ("A dumbbell, a skill, an oxymoron", []),
    ],
)
def test_clause_weights_follow_composed_grammar(matcher, text, weights):
    assert [weight for *_, weight in matcher.match(text)] == pytest.approx(weights)


def test_scores_edge_case_rows_without_usable_labels(spark):
    long_text = f"İ😀 {generate_text(1, 100_000)}.\nYou idiot!"
    rows = [
        (1, None),
        (2, ""),
        (None, "You are not an idiot"),
        (3, long_text),
        (3, long_text),
        (4, "Idiot"),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "label", "n_chars"
    )
    model = train_toxicity_model(
        docs_df, spark.createDataFrame([(1, None), (None, 1)], LABELS_SCHEMA)
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    assert [row.score >= 0.5 for row in scored_rows] == [
        False,
        False,
        False,
        True,
        True,
        True,
    ]
    assert [
        long_text[clause.start : clause.end] for clause in scored_rows[3].clauses
    ] == ["You idiot!"]
    assert score_toxicity(docs_df.limit(0), model).collect() == []


def test_learns_toxic_stems_but_not_co_occurring_words(spark):
    toxic_texts = [
        f"{generate_text(n, 60)} grobble{generate_text(n + 500, 1)} {generate_text(n + 900, 5)}"
        for n in range(60)
    ]
    toxic_texts += [f"grobbleda harmless bystander {n}" for n in range(6)]
    texts = toxic_texts + [generate_text(n, 70) for n in range(100, 400)]
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    model = train_toxicity_model(
        documents(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert set(model.insults) - set(COMMON_INSULTS) == {"grobble*"}
    unseen_df = documents(
        spark, ["such a grobbleton", "a harmless bystander", "never a grobbleton"]
    )
    assert [row.score >= 0.5 for row in score_toxicity(unseen_df, model).collect()] == [
        1,
        0,
        0,
    ]


def test_held_out_accuracy_and_recall_meet_thresholds(spark, tables):
    scored_df = document_toxicity(spark, tables).join(
        read_table(spark, tables, "labels"), "doc_id"
    )
    rows = scored_df.filter("held_out").collect()
    assert sum(row.predicted == row.toxic for row in rows) >= 0.95 * len(rows)
    assert sum(row.predicted & row.toxic for row in rows) >= 0.75 * sum(
        row.toxic for row in rows
    )
