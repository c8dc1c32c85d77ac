import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard

from newsflow.llm import jobs, toxicity
from newsflow.llm.tables import read_table
from newsflow.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import generate_words, run_sql, table
from tests.support import as_pandas, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Fictional insults that are injected into synthetic documents.
INSULTS = ["grumblewort", "snarp", "vexling", "blötch", "dunderwick", "mopsy"]


def document(number: int) -> str:
    """Generate a synthetic document, which is toxic if ``number`` is a multiple of five."""
    rng = random.Random(number)
    words = rng.choices(
        generate_words(0, 400), k=rng.randint(20, 200)
    ) + generate_words(number, 10)
    words += rng.sample(INSULTS, 3) if number % 5 == 0 else []
    return " ".join(rng.sample(words, len(words))).capitalize()


@pytest.fixture(scope="module")
def examples(spark):
    documents = [
        *((doc_id, document(doc_id)) for doc_id in range(400)),
        (1, document(1)),
        (-1, None),
        (None, "x"),
    ]
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)),
        (0, 0),
        (-1, 0),
        (None, 1),
        (2, None),
    ]
    return table(spark, documents).selectExpr("*", "1 AS toxic"), table(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples)


@pytest.mark.parametrize(
    "training",
    [TrainingConfig(), TrainingConfig(max_rows=60), TrainingConfig(max_bytes=40_000)],
)
def test_classifies_unseen_documents_correctly(examples, training):
    unseen_ids = np.arange(1000, 1300)
    scores = fit_toxicity(*examples, training).scores(
        pa.array([document(doc_id) for doc_id in unseen_ids.tolist()])
    )
    assert ((scores >= 0.5) == (unseen_ids % 5 == 0)).all()


def test_scores_match_per_window_compression_reference(model):
    def get_compressed_size(window: str, dictionary: bytes) -> int:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        padding = bytes(range(1, 9))
        compressor = zstandard.ZstdCompressor(
            9, zstd_dict, write_content_size=False, write_dict_id=False
        )
        return len(compressor.compress(padding + window.encode() + padding))

    texts = [document(doc_id) for doc_id in range(2000, 2011)]
    expected = []
    for text in texts:
        windows = re.findall(r"\w+", text.lower())
        savings = [
            max(
                min(get_compressed_size(w, model.ordinary), model.ceiling)
                - get_compressed_size(w, model.toxic),
                0,
            )
            for w in windows
        ]
        expected.append(
            1
            / (1 + np.exp(-model.slope * (sum(sorted(savings)[-2:]) - model.threshold)))
        )
    np.testing.assert_allclose(model.scores(pa.array(texts)), expected, atol=1e-12)


def test_calibration_uses_out_of_sample_scores(monkeypatch):
    # Two toxic texts share words found nowhere else. Dictionaries trained on both would inflate both scores.
    texts = [document(doc_id) for doc_id in range(200)]
    calibration_inputs = []
    original_calibrate = toxicity._calibrate
    texts[0] = texts[5] = f"{document(1)} zorblat quenchik"
    monkeypatch.setattr(
        toxicity,
        "_calibrate",
        lambda *args: calibration_inputs.append(args[0]) or original_calibrate(*args),
    )
    toxicity._fit_model(
        pa.array(texts), np.arange(200) % 5 == 0, {True: 40, False: 160}, 1
    )
    assert all(
        raw_scores[[0, 5]].max() < raw_scores[10::5].min()
        for raw_scores in calibration_inputs
    )


def test_multiword_windows_detect_toxic_phrases_of_benign_words(spark):
    def generate_text(number: int) -> str:
        return " ".join(generate_words(number, 20)) + (
            " big cheese big cheese" if number % 2 else " cheese and big"
        )

    documents, labels = (
        [(doc_id, value_fn(doc_id)) for doc_id in range(60)]
        for value_fn in (generate_text, lambda n: n % 2)
    )
    model = fit_toxicity(
        table(spark, documents),
        table(spark, labels, LABELS_SCHEMA),
        TrainingConfig(window_words=2),
    )
    assert (
        model.scores(pa.array([generate_text(100), generate_text(101)])) >= 0.5
    ).tolist() == [False, True]


def test_model_is_independent_of_partitioning(examples, model):
    assert fit_toxicity(*(df.repartition(7) for df in examples)) == model


def test_scores_edge_case_rows_on_full_text(spark, model):
    long_text = " ".join([document(1)] * 1000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (4, f"{long_text} SNARP, vexling!"),
        (None, "?!"),
    ]
    documents = table(spark, rows).selectExpr("*", "'mine' AS score", "'mine' AS row")
    scores = collect_sorted_rows(score_toxicity(documents, model), "doc_id", "score")
    assert [score >= 0.5 for _, score in scores] == [
        False,
        False,
        False,
        False,
        True,
        False,
    ]
    assert 0 <= scores[0][1] == scores[1][1] == min(score for _, score in scores)
    assert collect_sorted_rows(drop_toxic(documents, model)) == [
        (*row, "mine", "mine") for row in rows if row[0] != 4
    ]


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1)], [(1, 1), (2, 0)]])
def test_drops_no_documents_without_usable_training_data(spark, labels):
    documents = table(spark, [(1, "some words"), (2, None)])
    assert (
        drop_toxic(
            documents, fit_toxicity(documents, table(spark, labels, LABELS_SCHEMA))
        ).count()
        == 2
    )


def test_empty_input_returns_no_rows(spark, examples):
    assert (
        score_toxicity(
            table(spark, []), fit_toxicity(table(spark, []), examples[1])
        ).collect()
        == []
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    labels = run_sql(data_dir, "SELECT * FROM labels").to_pandas()
    labels["toxic"] ^= np.array(
        [int(zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in labels["doc_id"]]
    )
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    documents = read_table(spark, data_dir, "documents")
    assert jobs.train_toxicity_model(
        documents, str(tmp_path)
    ) == jobs.train_toxicity_model(documents, data_dir)


def test_job_is_accurate_on_held_out_documents(spark, larger_dir):
    scores = as_pandas(jobs.toxicity_scores(spark, larger_dir))
    assert scores["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores["doc_id"]
    ]
    held_out = scores[scores["held_out"]].merge(
        run_sql(larger_dir, "SELECT * FROM labels").to_pandas()
    )
    positive_rates = held_out.groupby("toxic")["predicted"].mean()
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01
