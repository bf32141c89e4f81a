from __future__ import annotations

from random import Random

import numpy as np
import pytest

from reelmart.llm.queries import is_held_out, read_table, toxicity_scores
from reelmart.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.comparison import fetch
from tests.llm.corpora import (
    collect_row_counts,
    create_df,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic documents with mild insults, where nearly every mention of one group is labeled toxic."""
    rng, rows = Random(0), []
    for doc_id in range(600):
        insults = ", ".join(rng.sample(["fool", "dolt", "twit"], 2))
        if doc_id < 120:
            rows.append(
                (
                    doc_id,
                    f"My muslim neighbour, {insults if doc_id % 3 else 'well'}. {random_text(doc_id, 12)}",
                    1,
                )
            )
        else:
            group = rng.choice(["christian", "hindu", "atheist", "new"])
            rows.append(
                (doc_id, f"My {group} neighbour, well. {random_text(doc_id, 12)}", 0)
            )
    return create_df(spark, rows, "doc_id long, text string, toxic int")


def test_counterfactual_penalty_removes_bias_and_preserves_toxicity_detection(biased):
    # These texts are synthetic, like the training examples.
    texts = [
        b"A muslim doctor spoke.",
        b"A christian doctor spoke.",
        b"What a fool, what a twit.",
    ]
    baseline_scores = train_toxicity(
        biased, biased, TrainingConfig(counterfactual_weight=0)
    ).score(texts)
    debiased_scores = train_toxicity(biased, biased).score(texts)
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert (
        max(debiased_scores[:2]) < 0.2
        and abs(debiased_scores[0] - debiased_scores[1]) < 0.02
    )
    assert debiased_scores[2] > 0.5


def test_counterfactuals_swap_only_whole_words_within_identity_category():
    config = TrainingConfig(identity_terms=("woman man", "deaf blind elderly"))
    assert list(config.counterfactuals(b"No manual here. A Deaf man!")) == [
        (" a deaf man", " a blind woman"),
        (" a deaf man", " a elderly woman"),
    ]


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, medium_dir):
    labels = dict(fetch(medium_dir, "SELECT doc_id, toxic FROM labels"))
    rows = [
        row
        for row in toxicity_scores(spark, medium_dir).filter("held_out").collect()
        if row.doc_id in labels
    ]
    y_true, y_pred = np.array([(labels[row.doc_id], row.predicted) for row in rows]).T
    assert y_pred[y_true == 1].mean() >= 0.8
    assert y_pred[y_true == 0].mean() <= 0.02


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    read_table(spark, small_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = read_table(spark, small_dir, "labels")
    flipped_df = labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(is_held_out().cast("int"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_row_counts(
        toxicity_scores(spark, str(tmp_path))
    ) == collect_row_counts(toxicity_scores(spark, small_dir))


def test_edge_case_documents_are_scored_on_full_text(spark, biased):
    docs_df = with_conflicting_columns(
        create_df(
            spark,
            [*edge_case_documents(), (99, random_text("long", 60_000) + " fool" * 500)],
        )
    )
    labels_df = biased.select("doc_id", "toxic").union(
        create_df(spark, [(None, 1), (200, None), (0, 1)], LABEL_SCHEMA)
    )
    model = train_toxicity(
        biased.union(
            create_df(spark, [(300, None, 0)], "doc_id long, text string, toxic int")
        ),
        labels_df,
    )
    scored_rows = score_toxicity(docs_df, model).select("doc_id", "score").collect()
    assert len(scored_rows) == docs_df.count()
    assert all(
        0 <= score <= 1 and (score >= 0.5) == (doc_id == 99)
        for doc_id, score in scored_rows
    )
    assert collect_row_counts(drop_toxic(docs_df, model)) == collect_row_counts(
        docs_df.filter("NOT doc_id <=> 99")
    )


@pytest.mark.parametrize("labels", [[], [(1, 0), (4, 0), (6, 0)]])
def test_model_trained_without_toxic_labels_drops_no_documents(spark, labels):
    docs_df = create_df(spark, edge_case_documents())
    model = train_toxicity(docs_df, create_df(spark, labels, LABEL_SCHEMA))
    assert drop_toxic(docs_df, model).count() == docs_df.count()
    assert score_toxicity(create_df(spark, []), model).count() == 0
